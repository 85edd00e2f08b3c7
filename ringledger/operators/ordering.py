"""Global positions in a total order without a single-partition window.

``row_number()`` over an unpartitioned window moves every row into one
task.  Instead the rows are range partitioned on the sort keys (Spark
samples the keys, so even a value shared by a third of the rows is spread
over many partitions when the later keys differ), sorted within each
partition and stored beside the checkpoints.  A row's position is then
the number of rows in earlier partitions plus its index inside its own
partition; the per-partition counts form a table with one row per
partition, whose size is bounded by the partition count and is therefore
safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringledger.session import stored_table

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def dense_positions(df: DataFrame, order: list[Column], name: str,
                    start: int = 0, partitions: int | None = None) -> DataFrame:
    """Add ``name``: the position of each row in ``order`` (from ``start``).

    Rows equal in every key take consecutive positions in an arbitrary order.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [f"_ord{i}" for i in range(len(order))]
    keyed = df.select("*", *[c.alias(k) for c, k in zip(order, keys)])
    laid_out = stored_table(
        keyed.repartitionByRange(n, *keys).sortWithinPartitions(*keys).drop(*keys).withColumn("_mid", F.monotonically_increasing_id()))
    tagged = laid_out.select(
        "*",
        F.shiftright(F.col("_mid"), _LOCAL_BITS).alias("_part"),
        (F.col("_mid") - F.shiftleft(F.shiftright(F.col("_mid"), _LOCAL_BITS), _LOCAL_BITS))
        .alias("_local"),
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_before"),
    )
    # one row per partition: a bounded broadcast
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(
        name, F.coalesce(F.col("_before"), F.lit(0)) + F.col("_local") + F.lit(start))
    return out.drop("_mid", "_part", "_local", "_before")
