"""Declared schemas of the raw tables, readers and writers.

Raw tables are read with their declared schema only: columns missing from a
file become typed nulls, extra columns are dropped, and nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringledger import spec

_S = T.StringType()


def _strings(names: list[str]) -> list[T.StructField]:
    return [T.StructField(n, _S) for n in names]


RAW_BOUT_TEXT: list[str] = (
    ["bout_url", "event_url", "event_name", "event_date", "event_location",
     "referee", "fighter_1", "fighter_2", "fighter_1_url", "fighter_2_url",
     "winner", "weight_class", "method", "round", "time", "number_of_rounds"]
    + [f"fighter{n}_{c}" for c in spec.COUNTERS[:1] for n in (1, 2)]
    + [f"fighter{n}_{c}" for c in ("sig_str", "total_str", "td") for n in (1, 2)]
    + [f"fighter{n}_{c}" for c in ("sub_att", "rev", "ctrl") for n in (1, 2)]
    + [f"fighter{n}_{z}_sig_str" for z in ("head", "body", "leg", "distance", "clinch", "ground")
       for n in (1, 2)]
)

SCHEMAS: dict[str, T.StructType] = {
    "raw_bouts": T.StructType(
        [T.StructField("seq", T.LongType()), T.StructField("ingested_at", T.TimestampNTZType())]
        + _strings(RAW_BOUT_TEXT)),
    "fighter_profiles": T.StructType(
        [T.StructField("seq", T.LongType()), T.StructField("scraped_at", T.TimestampNTZType())]
        + _strings(["fighter_url", "full_name", "height", "weight", "reach", "stance",
                    "date_of_birth"])),
    "scheduled_bouts": T.StructType(
        [T.StructField("seq", T.LongType())]
        + _strings(["event_url", "event_name", "event_date", "event_location",
                    "fighter_1", "fighter_2", "fighter_1_url", "fighter_2_url",
                    "weight_class", "number_of_rounds"])),
    "web_pages": T.StructType([
        T.StructField("page_id", T.LongType()), T.StructField("url", _S),
        T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("html", _S)]),
    "archived_pages": T.StructType([
        T.StructField("page_id", T.LongType()), T.StructField("url", _S),
        T.StructField("fetched_at", T.TimestampNTZType()), T.StructField("html", _S)]),
    "matchup_requests": T.StructType([
        T.StructField("request_id", T.LongType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("fighter1", _S), T.StructField("fighter2", _S),
        T.StructField("weight_class", _S), T.StructField("number_of_rounds", T.IntegerType())]),
    "prediction_log": T.StructType(
        [T.StructField("run_date", T.DateType())]
        + _strings(["event_name", "event_date", "location", "fighter_1", "fighter_2",
                    "weight_class", "predicted_winner"])
        + [T.StructField("confidence", T.DoubleType())]),
}


def table_path(root: str, name: str) -> str:
    """Location of a table under a root folder (one Parquet dataset per table)."""
    return f"{root.rstrip('/')}/{name}.parquet"


# Older bout files name the target and position statistics without the
# ``_sig_str`` suffix; a blank or missing new column falls back to them.
LEGACY_ALIASES: dict[str, str] = {
    f"fighter{n}_{z}_sig_str": f"fighter{n}_{z}"
    for n in (1, 2) for z in ("head", "body", "leg", "distance", "clinch", "ground")
}


def conform(df: DataFrame, schema: T.StructType, aliases: dict[str, str] | None = None) -> DataFrame:
    """Give ``df`` exactly ``schema``: add missing columns as typed nulls,
    drop extras, cast the rest, in the declared order.  ``aliases`` maps a
    column to a legacy one used when the column is missing or blank."""
    have = {f.name for f in df.schema.fields}
    aliases = aliases or {}
    cols = []
    for f in schema.fields:
        value = F.col(f.name) if f.name in have else None
        legacy = aliases.get(f.name)
        if legacy in have:
            value = F.lit(None) if value is None else value
            value = F.when(F.coalesce(value.cast("string"), F.lit("")) != "", value).otherwise(F.col(legacy))
        cols.append((value if value is not None else F.lit(None)).cast(f.dataType).alias(f.name))
    return df.select(cols)


def read_table(spark: SparkSession, root: str, name: str, row_key: bool = False) -> DataFrame:
    """Read a raw table by name with its declared schema.

    The files are read with their own footer schema so that a column absent
    from an older file becomes null instead of failing, then conformed.
    ``row_key`` adds the copy identity of :func:`with_row_key` at the scan.
    """
    df = spark.read.parquet(table_path(root, name))
    schema = SCHEMAS.get(name)
    df = conform(df, schema, LEGACY_ALIASES if name == "raw_bouts" else None) if schema is not None else df
    if row_key:
        df = with_row_key(df)
    return df


def with_row_key(df: DataFrame) -> DataFrame:
    """Add ``row_key``, a per-row identity that tells exact copies apart.

    Exact copies share ``seq``; history needs to order and pair them
    consistently across both sides of a bout.  The id is assigned right
    after the scan, before any filter, so it is a pure function of the
    stored files and their split layout.
    """
    return df.withColumn("row_key", F.monotonically_increasing_id())


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                fmt: str = "parquet") -> None:
    """Overwrite ``path`` with ``df`` (partitions are replaced dynamically
    when ``partition_by`` is given, so other partitions survive)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    w.format(fmt).save(path)


# Headed CSV that keeps texts to the character: a quote inside a field is doubled,
# and fields may hold line breaks and white space at their edges.
CSV_FORMAT = {"header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


# Fields may hold line breaks, so a file is read by one task whatever its size; writers start a new one after so many rows.
CSV_ROWS_PER_FILE = 100_000


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headed UTF-8 CSV export of a raw table by column name.

    Columns are matched by header name, then conformed.  An export cannot tell a
    missing text from an empty one, so both are empty.  Lines that do not fit the
    header are an error.
    """
    df = spark.read.options(**CSV_FORMAT, mode="FAILFAST").csv(path)
    table = conform(df, SCHEMAS[name], LEGACY_ALIASES if name == "raw_bouts" else None)
    return table.na.fill("")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_first_available(spark: SparkSession, name: str, locations: list[tuple[str, str]]) -> DataFrame:
    """Read ``name`` from the first location that exists, trying in order
    (``("parquet", path)`` or ``("csv", path)``); fail if none does."""
    for fmt, path in locations:
        if not path_exists(spark, path):
            continue
        if fmt == "csv":
            return read_csv_table(spark, path, name)
        return conform(spark.read.parquet(path), SCHEMAS[name],
                       LEGACY_ALIASES if name == "raw_bouts" else None)
    raise FileNotFoundError(f"no location holds {name}: {[p for _, p in locations]}")
