import random

import numpy as np

from ringledger.llm.periodic_runs import collapse_runs, find_runs, periodic_runs, report_runs
from tests.llm.samples import documents, odd_texts


def brute_force(words: list) -> list[tuple[int, int, int]]:
    """Start, period and length of all runs, by trying every period."""
    runs = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period) and not any(period % p == 0 and s <= start and start + length <= s + n for s, p, n in runs):
                runs.append((start, period, length))
            start = max(end, start + 1)
    return sorted(runs)


def repetitive(rng: random.Random) -> list[int]:
    letters, words = rng.choice([1, 2, 3, 5, 50]), []
    for _ in range(rng.randint(0, 6)):
        part = [rng.randrange(letters) for _ in range(rng.randint(1, 7))] * rng.choice([1, 1, 2, 4, 5, 9])
        words += part[:len(part) - rng.randint(0, 3)]
    return words


def test_runs_equal_every_period_tried():
    for seed in range(300):
        rng = random.Random(seed)
        texts = [repetitive(rng) for _ in range(8)]
        hashes = np.array([w for t in texts for w in t], np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        found = [[] for _ in texts]
        for row, start, length, period in zip(*map(np.ndarray.tolist, find_runs(hashes, np.cumsum([0, *map(len, texts)])))):
            found[row].append((start, period, length))
        assert found == [brute_force(t) for t in texts]


def test_texts(spark):
    texts = odd_texts() + ["a b " * 5 + "c", "A a " * 2 + "a a a", "x " * 60_000, "p\x1c q " * 9]
    docs = documents(spark, texts)
    rows = docs.select("doc_id", periodic_runs("text").alias("runs"), collapse_runs("text").alias("kept")).orderBy("doc_id").collect()
    for text, row in zip(texts, rows):
        words = (text or "").encode().split()
        if len(words) < 1000:
            assert [(r["start"], r["period"], r["length"]) for r in row["runs"]] == brute_force(words)
    assert [r["kept"] for r in rows[-4:]] == ["a b c", "A a A a a a a", "x", "p\x1c q"]
    assert rows[0]["kept"] == "" and rows[0]["runs"] == []


def test_report(spark):
    rows = report_runs(documents(spark, [None, "a b " * 5 + "c " * 10])).orderBy("doc_id").collect()
    assert tuple(rows[0])[:6] == (0, 0, None, None, None, None)
    assert tuple(rows[1])[:6] == (1, 2, 0, 10, 2, 5000)
    assert report_runs(documents(spark, ["x"]).limit(0)).count() == 0
