"""What multi-pass jobs store: compressed tables with the columns that are read again."""

import os
import time
from pathlib import Path

from pyspark.sql import functions as F

from ringledger.plans import history as J
from ringledger.plans import training as T
from ringledger.session import stored_table


def test_stored_tables_keep_all_rows_and_are_small(spark):
    df = spark.range(200_000).select((F.col("id") % 7).alias("a"), F.lit(None).cast("int").alias("b"), F.array(F.lit(1.5)).alias("c"))
    kept = stored_table(df)
    assert kept.exceptAll(df).isEmpty() and df.exceptAll(kept).isEmpty()
    folder = Path(kept.inputFiles()[0].removeprefix("file://")).parent
    assert sum(f.stat().st_size for f in folder.iterdir()) < 200_000  # less than a byte a row


def test_participants_are_read_back_by_column(spark, data_root):
    assert J.participants(spark, os.path.join(data_root, "sf0.001")).inputFiles()


def test_participants_hold_only_what_is_asked_for(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    some = J.participants(spark, root, ["seq", "side", "entity_id", "weight_lbs", "minutes"])
    assert set(some.columns) == {"seq", "side", "entity_id", "weight_lbs", "minutes"}
    everything = J.participants(spark, root).select(some.columns)
    assert some.exceptAll(everything).isEmpty() and everything.exceptAll(some).isEmpty()


def test_labelled_rows_hold_own_values_only_where_inputs_need_them(spark, data_root):
    root = os.path.join(data_root, "sf0.001")
    narrow, wide = T.labelled_rows(spark, root), T.labelled_rows(spark, root, differential_only=False)
    own = {"fighter1_is_debut", "fighter2_is_debut", "fighter1_features", "fighter2_features"}
    assert set(wide.columns) - set(narrow.columns) == own
    assert wide.select(narrow.columns).exceptAll(narrow).isEmpty() and wide.count() == narrow.count()


def test_no_shuffle_files_stay_behind_a_stored_table(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    shuffled = lambda: {f for f in disk.getAllFiles().mkString("\n").split("\n") if "shuffle_" in f}
    before, setting = shuffled(), spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
    kept = stored_table(spark.range(10_000).repartition(3, "id"))
    until = time.monotonic() + 20  # files are removed in the background
    while shuffled() - before and time.monotonic() < until:
        time.sleep(0.1)
    assert not shuffled() - before and kept.count() == 10_000
    assert spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled") == setting
