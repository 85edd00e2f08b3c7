import random

from pyspark.sql import functions as F

from ringledger.llm import quality
from tests.llm.samples import documents, odd_texts, prose


def make(rng, good):
    text = prose(rng, rng.randint(20, 200))
    return text if good else " | ".join(w.upper() + "!!" for w in text.split())


def test_held_out_accuracy(spark):
    rng = random.Random(6)
    quality_of = [i % 3 > 0 for i in range(400)]
    docs = documents(spark, [make(rng, q) for q in quality_of])
    labels = spark.createDataFrame([(i, int(q)) for i, q in enumerate(quality_of) if i < 200] + [(1, None), (999, 1)], "doc_id long, quality int")
    model = quality.fit(docs, labels)
    kept = {r["doc_id"] for r in quality.keep_good(docs, model).collect()}
    right = sum((i in kept) == quality_of[i] for i in range(200, 400))
    assert right >= 195


def test_odd_texts_get_a_score(spark):
    docs = documents(spark, odd_texts())
    rng = random.Random(7)
    for model in (quality.fit_texts([], []), quality.fit_texts(["a", "b"], ["c", "d"]), quality.fit_texts([make(rng, True) for _ in range(40)], [make(rng, False) for _ in range(40)])):
        scores = [r[0] for r in docs.orderBy("doc_id").select(quality.quality_score("text", model)).collect()]
        assert len(scores) == 10 and all(0 <= s <= 1 for s in scores)
        assert scores[0] == scores[1]  # null counts as empty


def test_no_labels(spark):
    docs = documents(spark, ["a", "b"])
    model = quality.fit(docs, spark.createDataFrame([], "doc_id long, quality int"))
    assert docs.select(F.min(quality.quality_score("text", model))).first()[0] == 0.5


def test_long_labelled_texts_are_learnt_from_too(spark):
    rng = random.Random(8)
    texts = [" ".join(make(rng, i % 2 > 0) for _ in range(60)) for i in range(100)]
    assert min(map(len, texts)) > quality.SAMPLE_CHARS
    docs = documents(spark, texts)
    kept = quality.keep_good(docs, quality.fit(docs, spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id long, quality int")))
    assert {r["doc_id"] for r in kept.collect()} == set(range(1, 100, 2))
