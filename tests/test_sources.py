"""Readers: CSV exports, first available location, legacy column names (made-up rows)."""

import pytest

from ringledger.plans.training import load_training_splits
from ringledger.sources.tables import read_first_available, table_path


def test_csv_with_quotes_and_legacy_columns(spark, tmp_path):
    csv = tmp_path / "bouts.csv"
    csv.write_text('seq,bout_url,fighter1_head,fighter1_head_sig_str,height\n'
                   '1,u1,3 of 4,,"5\' 10"""\n2,u2,1 of 1,2 of 2,x\n')
    df = read_first_available(spark, "raw_bouts", [("parquet", str(tmp_path / "missing")), ("csv", str(csv))])
    rows = {r["bout_url"]: r["fighter1_head_sig_str"] for r in df.collect()}
    assert rows == {"u1": "3 of 4", "u2": "2 of 2"}
    assert df.columns[:3] == ["seq", "ingested_at", "bout_url"]


def test_first_available_fails_when_nothing_exists(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_first_available(spark, "raw_bouts", [("parquet", str(tmp_path / "a")), ("csv", str(tmp_path / "b"))])


def test_prefers_parquet(spark, data_root):
    path = table_path(f"{data_root}/sf0.001", "fighter_profiles")
    df = read_first_available(spark, "fighter_profiles", [("parquet", path), ("csv", "/nonexistent")])
    assert df.count() > 0


def test_training_splits_round_trip(spark, data_root, tmp_path):
    from ringledger.plans.training import run_prepare_training_splits

    out = str(tmp_path / "splits")
    prep = run_prepare_training_splits(spark, f"{data_root}/sf0.001", out)
    table, pre = load_training_splits(spark, out)
    assert pre.inputs == prep.pre.inputs
    assert table.count() == prep.table.count()
    assert {r["split"] for r in spark.read.json(f"{out}/split_summary").collect()} == {"train", "val", "test", "all"}
