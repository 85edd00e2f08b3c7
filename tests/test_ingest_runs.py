"""Appending ingestion: new rows go after every stored row, stored rows stay,
and a rerun over the same pages adds nothing."""

from ringledger.plans import ingest as I
from ringledger.sources.tables import read_table, table_path


def test_second_run_adds_nothing(spark, data_root, tmp_path):
    src, work = f"{data_root}/sf0.001", str(tmp_path / "data")
    for t in ("web_pages", "raw_bouts", "fighter_profiles"):
        read_table(spark, src, t).write.parquet(table_path(work, t))
    before = spark.read.parquet(table_path(work, "raw_bouts"))
    stored = sorted(tuple(r) for r in before.collect())
    top = max(r["seq"] for r in before.select("seq").collect())

    first = I.run_ingest_completed_events(spark, work, work)
    after = spark.read.parquet(table_path(work, "raw_bouts"))
    assert after.count() == len(stored) + first
    new = after.where(f"seq > {top}").count()
    assert new == first
    kept = sorted(tuple(r) for r in after.where(f"seq <= {top}").collect())
    assert kept == stored
    assert I.run_ingest_completed_events(spark, work, work) == 0

    added = I.run_ingest_new_profiles(spark, work, work)
    assert I.run_ingest_new_profiles(spark, work, work) == 0
    assert added >= 0
