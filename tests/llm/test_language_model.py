import math
import random
from collections import Counter

from ringledger.llm import language_model as lm
from tests.llm.samples import documents, odd_texts, words


def own_words(text):
    return words(text, r"[^\x20\x09-\x0D]+") + [None]


def test_counts_and_base_scores_are_exact(spark, monkeypatch):
    monkeypatch.setattr(lm, "FREQUENT", 3)  # so that most words take the way of the join
    texts = odd_texts() + ["the cat sat on the mat", "the dog sat", "unknown words"]
    docs = documents(spark, texts)
    counts = lm.count_words(docs.filter("doc_id < 12"))
    n = Counter(w for t in texts[:12] for w in own_words(t))
    total = sum(n.values())
    assert (counts.total, counts.distinct) == (total, len(n))
    got = {r["doc_id"]: r for r in lm.score(docs.select("doc_id", "text"), counts, lm.fit(docs.filter("doc_id < 12"), counts)).collect()}
    for i, text in enumerate(texts):
        own = own_words(text)
        base = sum(math.log10((n[w] + 0.1) / (total + 0.1 * (len(n) + 1))) for w in own)
        assert got[i]["n_tokens"] == len(own) and got[i]["n_known"] == sum(n[w] > 0 for w in own)
        assert math.isclose(got[i]["base_score"], base, rel_tol=1e-9) and math.isfinite(got[i]["score"])


def test_word_order_raises_the_score_of_held_out_text(spark):
    rng = random.Random(11)
    nouns, verbs = [f"n{i}" for i in range(40)], [f"v{i}" for i in range(40)]
    texts = [" ".join(f"{rng.choice(nouns)} {rng.choice(verbs)}" for _ in range(60)) for _ in range(200)]
    docs = documents(spark, texts)
    training = docs.filter("doc_id >= 20")
    counts = lm.count_words(training)
    rows = lm.score(docs.filter("doc_id < 20").select("doc_id", "text"), counts, lm.fit(training, counts)).collect()
    assert all(r["score"] > r["base_score"] + 10 for r in rows)



def test_a_text_scores_the_same_after_any_other(spark):
    rng = random.Random(12)
    texts = [" ".join(rng.choices("a b c d e f g h".split(), k=30)) for _ in range(60)]
    docs = documents(spark, texts).coalesce(1)
    counts = lm.count_words(docs)
    model = lm.fit(docs, counts)
    scores = {r["score"] for first in texts[:8] for r in lm.score(documents(spark, [first, "b a d"]).coalesce(1), counts, model).filter("doc_id = 1").collect()}
    assert max(scores) - min(scores) < 1e-6


def test_word_order_counts_for_words_of_any_frequency(spark, monkeypatch):
    monkeypatch.setattr(lm, "CLASSED", 2)  # so that all but two words share one class
    rng = random.Random(13)
    texts = [" ".join(f"a{i} b{i}" for i in rng.choices(range(50), k=40)) for _ in range(100)]
    docs = documents(spark, texts)
    counts = lm.count_words(docs)
    asked = documents(spark, ["a1 b1 a2 b2 a3 b3", "a1 b2 a2 b3 a3 b1", "a1 b1 never a2"])
    scores = []
    for room in (1 << 19, 3):  # all pairs in the table, and most by the join
        monkeypatch.setattr(lm, "FREQUENT_PAIRS", room)
        rows = {r["doc_id"]: r for r in lm.score(asked, counts, lm.fit(docs, counts)).collect()}
        assert math.isclose(rows[0]["base_score"], rows[1]["base_score"]) and rows[0]["score"] > rows[1]["score"] + 3
        scores.append([rows[i]["score"] for i in range(3)])
    assert all(math.isclose(a, b, rel_tol=1e-6) for a, b in zip(*scores))


def test_scores_within_one_class_equal_plain_pair_counts(spark, monkeypatch):
    monkeypatch.setattr(lm, "CLASSED", 0)  # one class: only pairs of words tell
    monkeypatch.setattr(lm, "FREQUENT_PAIRS", 5)
    texts = ["a b c a b d", "b c e a a f", "", "c a b g"]
    docs = documents(spark, texts)
    counts = lm.count_words(docs)
    n = Counter(w for t in texts for w in own_words(t))
    pairs = Counter(p for t in texts for p in zip([None, *own_words(t)], own_words(t)))
    mass = sum(n.values()) + 0.1 * (len(n) + 1)

    def chance(before, word):
        after = [k for (b, _), k in pairs.items() if b == before]
        share = (n[word] + 0.1) / mass
        return (pairs[before, word] + len(after) * share) / (sum(after) + len(after)) if after else share

    asked = [*texts, "a g b never c"]
    rows = lm.score(documents(spark, asked), counts, lm.fit(docs, counts)).collect()
    for r in rows:
        own = own_words(asked[r["doc_id"]])
        assert math.isclose(r["score"], sum(math.log10(chance(b, w)) for b, w in zip([None, *own], own)), rel_tol=1e-4)
