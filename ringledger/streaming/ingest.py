"""Insert-only streaming ingestion keyed by URL.

Rows arrive as Parquet files in a landing folder.  Each micro-batch keeps,
per key, its earliest row by arrival order, drops keys the target already
holds and appends the rest.  The target itself is the record of seen keys,
so a batch replayed after a failure appends nothing twice, and the
checkpoint makes a restart resume after the last committed batch.  It is laid out
in hash buckets with Bloom filters, so a batch reads only the parts that may hold
its keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ringledger.functions import clean_text
from ringledger.session import cut_lineage
from ringledger.sources.tables import SCHEMAS, path_exists

BUCKETS = 64  # parts of a target, by hash of the key
LISTED = 1000  # keys that are looked up one by one


def _bucket(key: str):
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def stored_keys(spark: SparkSession, target: str, key: str, schema: T.StructType, wanted: DataFrame) -> DataFrame:
    """The keys of ``target`` that may equal one of ``wanted``.  Only buckets
    with wanted keys are read and, for up to :data:`LISTED` keys, of these only
    row groups whose Bloom filter may hold one."""
    if not path_exists(spark, target):  # before the first batch
        return spark.createDataFrame([], T.StructType([schema[key]]))
    stored = spark.read.schema(T.StructType([schema[key], T.StructField("bucket", T.IntegerType())])).parquet(target)
    buckets = [r[0] for r in wanted.select(_bucket(key)).distinct().collect()]  # BUCKETS at most
    listed = [r[0] for r in wanted.select(key).distinct().limit(LISTED + 1).collect()]
    stored = stored.where(F.col("bucket").isin(buckets))
    return (stored.where(F.col(key).isin(listed)) if len(listed) <= LISTED else stored).select(key)


def insert_new(batch: DataFrame, target: str, key: str, order: list[str], schema: T.StructType) -> None:
    """Append to ``target`` the earliest row (by ``order``) of every key it
    does not hold yet."""
    first = cut_lineage(batch.groupBy(key).agg(F.min_by(F.struct(*schema.fieldNames()), F.struct(*order)).alias("r")).select("r.*"))
    new = first.join(stored_keys(batch.sparkSession, target, key, schema, first), key, "left_anti")
    (new.select(*schema.fieldNames(), _bucket(key).alias("bucket")).repartition("bucket").write.mode("append").partitionBy("bucket")
     .option(f"parquet.bloom.filter.enabled#{key}", "true").parquet(target))


def run_insert_only(spark: SparkSession, source: str, target: str, checkpoint: str, table: str,
                    key: str, order: list[str], keep=None, max_files_per_trigger: int | None = None) -> None:
    """Process everything that has arrived in ``source`` (``availableNow``) and stop."""
    schema = SCHEMAS[table]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(source)
    if keep is not None:
        stream = stream.where(keep)

    def batch(df: DataFrame, epoch_id: int) -> None:
        insert_new(df, target, key, order, schema)

    q = (stream.writeStream.foreachBatch(batch).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def ingest_bouts(spark: SparkSession, source: str, target: str, checkpoint: str,
                 max_files_per_trigger: int | None = None) -> None:
    """Raw bout rows keyed by bout URL; the earliest by (ingested_at, seq) wins."""
    run_insert_only(spark, source, target, checkpoint, "raw_bouts", "bout_url", ["ingested_at", "seq"],
                    max_files_per_trigger=max_files_per_trigger)


def ingest_profiles(spark: SparkSession, source: str, target: str, checkpoint: str,
                    max_files_per_trigger: int | None = None) -> None:
    """Named profile rows keyed by exact URL; stored profiles are never updated."""
    run_insert_only(spark, source, target, checkpoint, "fighter_profiles", "fighter_url",
                    ["scraped_at", "seq"], keep=clean_text("full_name").isNotNull(),
                    max_files_per_trigger=max_files_per_trigger)
