"""Extraction and incremental ingestion jobs over stored pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger import spec
from ringledger.functions import parse_event_date
from ringledger.operators import extract as X
from ringledger.session import cut_lineage
from ringledger.sources.tables import RAW_BOUT_TEXT, SCHEMAS, read_table, table_path

AS_OF = "2026-07-01"

# Statistics of a stored bout, in the raw table's order.
STATISTICS = [c for c in RAW_BOUT_TEXT if c.startswith(("fighter1_", "fighter2_"))]


def pages(spark: SparkSession, root: str) -> DataFrame:
    """All stored pages, every fetch of each URL."""
    return read_table(spark, root, "web_pages")


def look_up(p: DataFrame, urls: DataFrame) -> DataFrame:
    """The pages stored under ``urls`` (its first column), each in its latest fetch."""
    wanted = p.join(urls.select(F.col(urls.columns[0]).alias("url")).distinct(), "url", "left_semi")
    latest = wanted.groupBy("url").agg(F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id"))
    return wanted.join(latest, ["url", "page_id"], "left_semi")


def _kind(kind: str):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return X.extract(read_table(spark, root, "web_pages"), kind)
    job.__name__ = kind
    job.__doc__ = f"Rows of ``{kind}`` over every stored page."
    return job


def extract_events(spark: SparkSession, root: str) -> DataFrame:
    """Events on every stored page."""
    return X.listed_events(read_table(spark, root, "web_pages"))


def extract_bout_results(spark: SparkSession, root: str) -> DataFrame:
    """Results of bouts on every stored page."""
    return X.bout_results(read_table(spark, root, "web_pages"))


extract_bout_header = _kind("extract_bout_header")
extract_round_totals = _kind("extract_round_totals")
extract_round_breakdown = _kind("extract_round_breakdown")
extract_profile_links = _kind("extract_profile_links")
extract_profiles = _kind("extract_profiles")


def upcoming_events(p: DataFrame) -> DataFrame:
    return X.listed_events(p.where(F.col("url").contains("events/upcoming")))


def _card_pages(p: DataFrame) -> DataFrame:
    events = upcoming_events(p).select(F.col("event_url").alias("url")).distinct()
    return p.join(events, "url", "left_semi")


def extract_scheduled_bouts(spark: SparkSession, root: str) -> DataFrame:
    """Announced pairs on the fight-card pages of listed upcoming events."""
    return X.extract(_card_pages(read_table(spark, root, "web_pages")), "extract_scheduled_bouts")


def sum_round_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Per-bout, per-side totals of every stored bout detail page."""
    return X.sum_round_statistics(read_table(spark, root, "web_pages"))


def watermark(raw: DataFrame):
    """Latest parseable event date of the stored bouts (a scalar subquery)."""
    return raw.select(F.max(parse_event_date("event_date"))).scalar()


def completed_events(p: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Every listing of a completed event with a known date not after ``as_of``."""
    listed = X.listed_events(p.where(F.col("url").contains("events/completed")))
    return listed.withColumn("date", parse_event_date("event_date")).where(F.col("date") <= F.to_date(F.lit(as_of)))


def new_events(p: DataFrame, raw: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """Completed listed events after the stored watermark and not after ``as_of``;
    one row per event URL (its first listing)."""
    mark = watermark(raw)
    keep = completed_events(p, as_of).where(mark.isNull() | (F.col("date") > mark))
    first = keep.groupBy("event_url").agg(F.min_by(
        F.struct("event_name", "event_date", "date", "event_location"),
        F.struct("page_id", "position")).alias("e"))
    return first.select("event_url", "e.*")


def events_after_watermark(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Completed events newer than every stored bout."""
    ev = new_events(pages(spark, root), read_table(spark, root, "raw_bouts"), as_of)
    return ev.select("event_url", "event_name", F.col("date").alias("event_date"), "event_location")


def candidate_links(p: DataFrame) -> DataFrame:
    """Distinct absolute profile links of the index pages with their first place."""
    links = X.extract(p.where(F.col("url").contains("statistics/fighters")), "extract_profile_links")
    return links.groupBy("fighter_url").agg(F.min(F.struct("page_id", "position")).alias("f")).select(
        "fighter_url", F.col("f.page_id").alias("first_page_id"), F.col("f.position").alias("first_position"))


def new_profile_links(spark: SparkSession, root: str) -> DataFrame:
    """Index links that the stored profile table does not hold yet."""
    stored = read_table(spark, root, "fighter_profiles").select("fighter_url")
    return candidate_links(pages(spark, root)).join(stored, "fighter_url", "left_anti")


def _as_pair(landed: str, attempted: str):
    return F.format_string("%d of %d", F.col(landed), F.col(attempted))


def _as_clock(seconds: str):
    s = F.greatest(F.col(seconds), F.lit(0))
    return F.format_string("%d:%02d", F.floor(s / 60).cast("long"), F.pmod(s, F.lit(60)))


def raw_counts(details: DataFrame) -> DataFrame:
    """Detail pages in the raw tables' text layout: one row per page with its
    header and ``fighter1_`` and ``fighter2_`` statistics."""
    pairs = [s.removesuffix("_landed") for s in spec.MEASURES if s.endswith("_landed")]
    text = {c: F.col(c).cast("string") for c in ("kd", "sub_att", "rev")} | {"ctrl": _as_clock("ctrl_seconds")} | {
        c: _as_pair(f"{c}_landed", f"{c}_attempted") for c in pairs}
    return details.groupBy("page_id", F.col("url").alias("bout_url")).agg(
        F.first("referee").alias("referee"), F.first("number_of_rounds").alias("number_of_rounds"),
        *[F.max(F.when(F.col("side") == n, value)).alias(f"fighter{n}_{c}") for n in (1, 2) for c, value in text.items()])


def export_raw_counts(spark: SparkSession, root: str) -> DataFrame:
    """Statistics of every archived bout detail page as raw text, to store or
    to compare with stored rows; blank where a page has none."""
    archived = read_table(spark, root, "archived_pages")
    details = archived.where(F.col("url").contains("fight-details/"))
    counts = raw_counts(X.bout_details(details)).select("page_id", *STATISTICS)
    return details.select("page_id", F.col("url").alias("bout_url")).join(counts, "page_id", "left").select(
        "page_id", "bout_url", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in STATISTICS])


def completed_event_rows(p: DataFrame, raw: DataFrame, as_of: str = AS_OF) -> DataFrame:
    """New raw bout rows (text, raw layout) from the pages of new events."""
    events = new_events(p, raw, as_of)
    results = X.bout_results(look_up(p, events.select("event_url")))
    bouts = results.join(events.select("event_url", "event_name", "event_date", "event_location"),
                         "event_url")
    detail_pages = look_up(p, bouts.select("bout_url"))
    out = bouts.join(raw_counts(X.bout_details(detail_pages)).drop("page_id"), "bout_url", "left")
    cols = [f.name for f in SCHEMAS["raw_bouts"].fields if f.name not in ("seq", "ingested_at")]
    return out.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in cols])


def ingest_completed_events(spark: SparkSession, root: str, as_of: str = AS_OF) -> DataFrame:
    """Raw bout rows built from the stored pages of events newer than the stored bouts."""
    return completed_event_rows(pages(spark, root), read_table(spark, root, "raw_bouts"), as_of)


def append_rows(spark: SparkSession, new_rows: DataFrame, target: str, table: str,
                time_col: str) -> int:
    """Append ``new_rows`` to the table at ``target`` with ``seq`` and
    ``time_col`` after every stored row; returns the number of rows added.

    New rows are numbered after the stored maximum ``seq`` in a stable
    order; nothing is written when there is nothing new.
    """
    from ringledger.operators.ordering import dense_positions

    stored = spark.read.parquet(target)
    top = stored.agg(F.max("seq").alias("s"), F.max(time_col).alias("t")).first()
    n = new_rows.count()
    if n == 0:
        return 0
    base_seq = -1 if top["s"] is None else top["s"]
    keyed = dense_positions(new_rows, [F.col(new_rows.columns[0])], "_pos", start=1)
    stamped = keyed.select(
        (F.lit(base_seq) + F.col("_pos")).cast("long").alias("seq"),
        (F.coalesce(F.lit(top["t"]).cast("timestamp_ntz"), F.current_timestamp().cast("timestamp_ntz"))
         + F.expr("INTERVAL 1 SECOND")).alias(time_col),
        *[c for c in new_rows.columns])
    schema = SCHEMAS[table]
    stamped.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]) \
        .write.mode("append").parquet(target)
    return n


def run_ingest_completed_events(spark: SparkSession, root: str, target_root: str,
                                as_of: str = AS_OF) -> int:
    """Append new bout rows to ``target_root``'s raw_bouts; a rerun adds nothing
    because the watermark then covers the appended events."""
    raw_path = table_path(target_root, "raw_bouts")
    # a checkpoint, not a cache: a cached plan would be matched again on a
    # rerun and replay rows computed before this run's append
    rows = cut_lineage(completed_event_rows(pages(spark, root), spark.read.parquet(raw_path), as_of))
    return append_rows(spark, rows, raw_path, "raw_bouts", "ingested_at")


def new_profile_rows(p: DataFrame, stored: DataFrame) -> DataFrame:
    """Profiles extracted for index links that have no stored profile yet."""
    cands = candidate_links(p).join(stored.select("fighter_url"), "fighter_url", "left_anti")
    profile_pages = look_up(p, cands.select("fighter_url"))
    prof = X.extract(profile_pages, "extract_profiles")
    return prof.where(F.regexp_replace("full_name", r"^\s+|\s+$", "") != "").select(
        "fighter_url", "full_name", "height", "weight", "reach", "stance", "date_of_birth")


def ingest_new_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profiles of index links without a stored profile, extracted from stored pages."""
    return new_profile_rows(pages(spark, root), read_table(spark, root, "fighter_profiles"))


def run_ingest_new_profiles(spark: SparkSession, root: str, target_root: str) -> int:
    """Insert-only append of new profiles to ``target_root``'s fighter_profiles."""
    path = table_path(target_root, "fighter_profiles")
    rows = cut_lineage(new_profile_rows(pages(spark, root), spark.read.parquet(path)))
    return append_rows(spark, rows, path, "fighter_profiles", "scraped_at")


def schedule_rows(p: DataFrame) -> DataFrame:
    """Announced bouts of every listed upcoming event with a stored card page."""
    events = upcoming_events(p)
    first = events.groupBy("event_url").agg(F.min_by(
        F.struct("event_name", "event_date", "event_location"), F.struct("page_id", "position")).alias("e"))
    cards = X.extract(look_up(p, events.select("event_url")),
                      "extract_scheduled_bouts")
    out = cards.join(first, "event_url")
    return out.select(
        "event_url", F.col("e.event_name").alias("event_name"), F.col("e.event_date").alias("event_date"),
        F.col("e.event_location").alias("event_location"), "fighter_1", "fighter_2",
        "fighter_1_url", "fighter_2_url", "weight_class",
        F.when(F.col("position") == 1, F.lit("5")).otherwise(F.lit("3")).alias("number_of_rounds"))


def refresh_schedule(spark: SparkSession, root: str) -> DataFrame:
    """The table of announced bouts rebuilt from stored listings and cards."""
    return schedule_rows(pages(spark, root))


def run_refresh_schedule(spark: SparkSession, root: str, target_root: str) -> int:
    """Replace ``target_root``'s scheduled_bouts with the rebuilt table (an
    empty result still writes the schema)."""
    from ringledger.operators.ordering import dense_positions

    rows = schedule_rows(pages(spark, root))
    numbered = dense_positions(rows, [F.col("event_url"), F.col("fighter_1_url"), F.col("fighter_2_url")],
                               "seq")
    schema = SCHEMAS["scheduled_bouts"]
    out = cut_lineage(numbered.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]))
    out.write.mode("overwrite").parquet(table_path(target_root, "scheduled_bouts"))
    return out.count()


def limit_events(events: DataFrame, n: int) -> DataFrame:
    """The first ``n`` listed events in listing order (page, then position),
    for bounded trial runs of ingestion."""
    return events.orderBy("page_id", "position").limit(n)


def limit_links_per_index(links: DataFrame, pages: DataFrame, n: int,
                          letters: list[str] | None = None) -> DataFrame:
    """At most ``n`` profile links of each chosen index page (by the page's
    ``char=`` letter), in page order, for bounded trial runs."""
    from pyspark.sql import Window

    letter = F.regexp_extract(F.col("url"), r"char=([a-z])", 1)
    chosen = pages.select("page_id", letter.alias("letter"))
    if letters:
        chosen = chosen.where(F.col("letter").isin(*letters))
    ranked = links.join(chosen, "page_id").withColumn(
        "_r", F.row_number().over(Window.partitionBy("page_id").orderBy("position")))
    return ranked.where(F.col("_r") <= n).drop("_r", "letter")
