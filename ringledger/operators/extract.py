"""Spark jobs that extract tables from stored pages.

Pages are independent, so each extractor runs per page inside
``mapInArrow`` tasks and needs no shuffle; a cheap JVM-side filter on the
URL or markup drops pages of other kinds before any Python runs.  Of a page
with broken markup everything that the parser understands is extracted.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from ringledger import spec
from ringledger.session import ship_package
from ringledger.sources import pages as PG

# A date as listings write it; white space and digits of any script.
LISTED_DATE = (r"(?iU)(?:january|february|march|april|may|june|july|august|september|october|november|december)"
               r"\s+\d{1,2},?\s*\d{4}")
# Words in a result and the outcome that they mean; the first that occurs decides.
OUTCOME_WORDS = (("draw", "draw"), ("nc", "nc"), ("no contest", "nc"), ("dq", "dq"), ("disqualif", "dq"), ("win", "win"), ("loss", "loss"))

_S, _I, _L = T.StringType(), T.IntegerType(), T.LongType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "extract_table_rows": _schema(("page_id", _L), ("url", _S), ("rows", T.ArrayType(_schema(
        ("heading", T.BooleanType()),
        ("links", T.ArrayType(_schema(("href", _S), ("url", _S), ("text", _S)))),
        ("cells", T.ArrayType(_schema(("text", _S), ("pieces", _S)))))))),
    "extract_bout_header": _schema(("page_id", _L), ("url", _S), ("referee", _S),
                                   ("number_of_rounds", _S)),
    "extract_round_totals": _schema(
        ("page_id", _L), ("url", _S), ("round", _I), ("side", _I), ("kd", _I),
        ("sig_str_landed", _I), ("sig_str_attempted", _I), ("total_str_landed", _I),
        ("total_str_attempted", _I), ("td_landed", _I), ("td_attempted", _I), ("sub_att", _I),
        ("rev", _I), ("ctrl_seconds", _I)),
    "extract_round_breakdown": _schema(
        ("page_id", _L), ("url", _S), ("round", _I), ("side", _I),
        *[(f"{z}_sig_str_{k}", _I) for z, _ in PG.BREAKDOWN_CELLS for k in ("landed", "attempted")]),
    "extract_bout_details": _schema(("page_id", _L), ("url", _S), ("referee", _S), ("number_of_rounds", _S),
                                    ("side", _I), *[(m, _I) for m in spec.MEASURES]),
    "extract_profile_links": _schema(("page_id", _L), ("position", _I), ("fighter_url", _S)),
    "extract_profiles": _schema(
        ("page_id", _L), ("fighter_url", _S), ("full_name", _S), ("height", _S), ("weight", _S),
        ("reach", _S), ("stance", _S), ("date_of_birth", _S)),
    "extract_scheduled_bouts": _schema(
        ("page_id", _L), ("event_url", _S), ("position", _I), ("fighter_1", _S),
        ("fighter_2", _S), ("fighter_1_url", _S), ("fighter_2_url", _S), ("weight_class", _S)),
}



def _prefilter(kind: str) -> Column:
    html, url = F.col("html"), F.col("url")
    return {
        "extract_table_rows": html.contains("event-details") | html.contains("fight-details"),
        "extract_bout_header": html.contains(PG.STAT_TABLE),
        "extract_round_totals": html.contains(PG.STAT_TABLE),
        "extract_round_breakdown": html.contains(PG.STAT_TABLE),
        "extract_bout_details": html.contains(PG.STAT_TABLE),
        "extract_profile_links": html.contains("fighter-details/"),
        "extract_profiles": url.contains("fighter-details/"),
        "extract_scheduled_bouts": html.contains("fighter-details"),
    }[kind]


PIECE_CHARS = 1 << 20  # pages are parsed and passed on in pieces of about this size


def _runner(kind: str):
    schema = to_arrow_schema(SCHEMAS[kind])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from ringledger.sources import pages

        fn = getattr(pages, kind)
        for batch in batches:
            rows, size = [], 0
            for page_id, url, html in zip(*[batch[c] for c in ("page_id", "url", "html")]):
                text = html.as_py()
                rows += [r | {"page_id": page_id.as_py()} for r in fn(url.as_py(), text)]
                size += len(text)
                if size >= PIECE_CHARS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def extract(pages: DataFrame, kind: str) -> DataFrame:
    """Run extractor ``kind`` (a key of :data:`SCHEMAS`) over a pages table.  However
    many pages a task has, it holds the rows of a few at a time."""
    ship_package(pages.sparkSession)
    src = pages.where(_prefilter(kind)).select("page_id", "url", "html")
    return src.mapInArrow(_runner(kind), SCHEMAS[kind])


def _linked(row: Column, part: str) -> Column:
    return F.filter(row["links"], lambda link: link["href"].contains(part))


def listed_events(pages: DataFrame) -> DataFrame:
    """Events of listing pages: a table row with a named link to an event is
    one.  Rows are numbered within their page, which needs no shuffle."""
    named = lambda row: F.filter(_linked(row, "event-details"), lambda link: link["text"] != "")
    rows = extract(pages.where(F.col("html").contains("event-details")), "extract_table_rows")
    events = rows.select("page_id", F.posexplode(F.filter("rows", lambda row: F.size(named(row)) > 0)).alias("position", "row"))
    cell = lambda n, field: F.coalesce(F.get(F.col("row.cells"), F.lit(n))[field], F.lit(""))
    return events.select("page_id", (F.col("position") + 1).alias("position"), F.get(named(F.col("row")), F.lit(0)).alias("link"),
                         F.regexp_extract(cell(0, "pieces"), LISTED_DATE, 0).alias("event_date"), cell(1, "text").alias("event_location")) \
        .select("page_id", "position", F.col("link.url").alias("event_url"), F.col("link.text").alias("event_name"), "event_date", "event_location")


def bout_results(pages: DataFrame) -> DataFrame:
    """Bouts of event result pages: a table row with an outcome that links to
    the bout and with two named fighters is one."""
    rows = extract(pages.where(F.col("html").contains("fight-details")), "extract_table_rows")
    bouts = rows.select("page_id", F.col("url").alias("event_url"), F.explode("rows").alias("row")).where(~F.col("row.heading"))
    said = F.lower(F.col("bout.text"))
    outcome = F.coalesce(*[F.when(said.contains(word), F.lit(name)) for word, name in OUTCOME_WORDS])
    named = bouts.select("page_id", "event_url", F.col("row.cells").alias("cells"), F.get(_linked(F.col("row"), "fight-details"), F.lit(0)).alias("bout"),
                         F.slice(_linked(F.col("row"), "fighter-details"), 1, 2).alias("fighters")) \
        .withColumn("outcome", outcome).where(F.col("outcome").isNotNull() & (F.size(F.filter("fighters", lambda f: f["text"] != "")) == 2))
    side = lambda n, field: F.col("fighters")[n][field]
    cell = lambda n, field="text": F.when(F.size("cells") >= 10, F.col("cells")[n][field]).otherwise("")
    return named.select(
        "page_id", "event_url", F.col("bout.url").alias("bout_url"), "outcome", side(0, "text").alias("fighter_1"), side(1, "text").alias("fighter_2"),
        side(0, "url").alias("fighter_1_url"), side(1, "url").alias("fighter_2_url"),
        F.when(F.col("outcome") == "win", side(0, "text")).when(F.col("outcome") == "loss", side(1, "text")).otherwise("").alias("winner"),
        cell(6).alias("weight_class"), cell(7, "pieces").alias("method"), cell(8).alias("round"), cell(9).alias("time"))


def bout_details(pages: DataFrame) -> DataFrame:
    """Header and per-side totals of every detail page (zeros without rounds)."""
    return extract(pages, "extract_bout_details").groupBy("page_id", "url", "side").agg(
        F.first("referee").alias("referee"), F.first("number_of_rounds").alias("number_of_rounds"),
        *[F.sum(m).alias(m) for m in spec.MEASURES])


def sum_round_statistics(pages: DataFrame) -> DataFrame:
    """Per-bout, per-side totals of every detail page (zeros without rounds)."""
    return bout_details(pages).drop("referee", "number_of_rounds")
