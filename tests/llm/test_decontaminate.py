import random

from ringledger.llm.decontaminate import drop_contaminated, find_contamination
from tests.llm.samples import documents, odd_texts, prose, words

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def brute_force(text, items):
    own, hit, found = words(text, WORD), set(), set()
    for name, item in items:
        w = words(item, WORD)
        n = min(10, len(w))
        spans = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if n and tuple(own[i:i + n]) in spans:
                hit |= set(range(i, i + n))
                found.add(str(name))
    return len(own), len(hit), sorted(found)


def test_equals_comparing_every_span(spark):
    rng = random.Random(2)
    items = [(i, prose(rng, rng.randint(10, 60))) for i in range(12)] + [(90, "only three words"), (91, None), (92, ""), (93, "la " * 40), (10, "same words again and again in a second item here")]
    texts = odd_texts() + ["la " * 60, "here are only THREE words!", "only three"]
    for _ in range(60):
        own = prose(rng, 80).split()
        w = rng.choice(items)[1] or ""
        start = rng.randrange(max(1, len(w.split())))
        own[rng.randrange(80):0] = w.upper().split()[start:start + rng.randint(5, 30)]
        texts.append(", ".join(own))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = {r["doc_id"]: r for r in find_contamination(documents(spark, texts), benchmark).collect()}
    for i, text in enumerate(texts):
        assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == brute_force(text, items), i


def test_filter_keeps_clean_documents_and_columns(spark):
    passage = prose(random.Random(4), 12)
    docs = documents(spark, [f"x {passage} y", passage[:30], None])
    kept = drop_contaminated(docs, spark.createDataFrame([("a", passage)], "item_id string, text string"))
    assert kept.columns == docs.columns and sorted(r["doc_id"] for r in kept.collect()) == [1, 2]


def test_filter_judges_rows_without_or_with_a_shared_id(spark):
    passage = prose(random.Random(4), 12)
    docs = spark.createDataFrame([(None, f"x {passage}"), (None, "clean"), (1, passage), (1, "clean too")], "doc_id long, text string")
    kept = drop_contaminated(docs, spark.createDataFrame([("a", passage)], "item_id string, text string"))
    assert sorted(r["text"] for r in kept.collect()) == ["clean", "clean too"]


def test_empty_benchmark(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r["n_hit"] for r in find_contamination(documents(spark, ["a b", None]), none).collect()] == [0, 0]
