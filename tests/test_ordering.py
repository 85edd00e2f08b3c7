"""Global positions without a single-partition window, and the catch-bout
closure used by streaming state (rows are made up)."""

import random

from pyspark.sql import functions as F

from ringledger.operators.ordering import dense_positions


def test_dense_positions_follow_the_order_with_ties_and_nulls(spark):
    rng = random.Random(11)
    rows = [(rng.choice([None, 1, 2, 3]), rng.randrange(50), i) for i in range(500)]
    df = spark.createDataFrame(rows, "d int, s int, i int")
    out = dense_positions(df, [F.col("d").isNull(), F.col("d"), F.col("s")], "pos", partitions=7).collect()
    assert sorted(r["pos"] for r in out) == list(range(500))
    by_pos = sorted(out, key=lambda r: r["pos"])
    keys = [(r["d"] is None, r["d"] or 0, r["s"]) for r in by_pos]
    assert keys == sorted(keys)
