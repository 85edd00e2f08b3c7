"""All stages over small made-up tables with odd rows."""

import random

import corpus_pipeline
from tests.llm.samples import odd_texts, prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _row string, score double"


def tables(spark, folder, texts, passage):
    rows = [(i, t, None, "s", len(t or ""), f"own {i}", 0.5) for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, *rows[-1:]], SCHEMA).write.parquet(f"{folder}/documents.parquet")  # the last row is repeated
    spark.createDataFrame([(i, 1) for i in range(len(texts))], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("b1", passage), (None, None), ("b2", "")], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_stages_over_odd_rows(spark, tmp_path):
    rng = random.Random(3)
    passage, base = prose(rng, 15), prose(rng, 80)
    texts = [*odd_texts(), base, f"{base} end", f"{prose(rng, 30)} {passage} {prose(rng, 9)}", f"{prose(rng, 40)} write to a@b.com", prose(rng, 50)]
    tables(spark, str(tmp_path), texts, passage)
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        before = docs
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/stage{number}")
        docs = spark.read.parquet(f"{tmp_path}/stage{number}")
        kept[name] = docs.count()
        if number < len(corpus_pipeline.STAGES) - 1:
            assert docs.dtypes == before.dtypes
            assert all(r["_row"] == f"own {r['doc_id']}" for r in docs.collect())
    assert kept["quality"] == len(texts) + 1  # one class of labels only: nothing to reject
    assert kept["near duplicates"] == len(texts) + 1 - 4  # a word, a long text, an edited and a repeated row
    assert kept["benchmark"] == kept["personal data"] == kept["encoding"] == kept["near duplicates"] - 1
    texts_left = [r["text"] for r in spark.read.parquet(f"{tmp_path}/stage3").collect()]
    assert sum("<email>" in (t or "") for t in texts_left) == 1 and not any("a@b.com" in (t or "") for t in texts_left)


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
