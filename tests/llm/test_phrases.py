import random
import re
from collections import Counter

import pytest

from ringledger.llm import phrases
from tests.llm.samples import odd_texts


def brute_force(rows: list, least: int, best: int) -> list[tuple]:
    counts, total = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if a >= least and len(p) > 2}
    out = []
    for (lang, *words), a in frequent.items():
        size = len(words)
        cuts = [(2_000_000 * a // (counts[(lang, *words[:k])] + counts[(lang, *words[k:])]), k) for k in range(1, size)]
        inside = any(len(q) > size + 1 and q[0] == lang and 100 * b >= 80 * a and any(list(q[i:i + size]) == words for i in range(1, len(q) - size + 1))
                     for q, b in frequent.items())
        if not inside:
            score, k = min(cuts)
            out.append((lang, -score, -a, " ".join(words).encode(), counts[(lang, *words[:k])], counts[(lang, *words[k:])]))
    ranks, result = Counter(), []
    for lang, score, a, phrase, l, r in sorted(out):
        ranks[lang] += 1
        if ranks[lang] <= best:
            result.append((lang, ranks[lang], phrase.decode(), -a, l, r, total[lang], -score))
    return result


def rows_of(seed: int) -> list:
    rng = random.Random(seed)
    vocabulary = ["the", "The", "a", "of", "x\x1c", "é", "漢字", *[f"w{i}" for i in range(25)]]
    fixed = [[rng.choice(vocabulary) for _ in range(rng.randint(2, 9))] for _ in range(8)]
    rows = []
    for i in range(150):
        text = ""
        for _ in range(rng.randint(0, 40)):
            words = rng.choice([rng.choice(fixed), [rng.choice(vocabulary)]])
            text += rng.choice([" ", "  ", "\t", " \t "]).join(words) + rng.choice([" ", ", ", "\n", ".", " ", " "])
        rows.append((rng.choice(["en", "fr", None]), text))
    return rows + [("en", "same words again and again " * 40)] * 3 + [("de", t) for t in odd_texts()]


@pytest.mark.parametrize("seed, bits", [(1, 28), (2, 6)])  # the second with a filter that is soon full
def test_phrases_equal_plain_counts(spark, monkeypatch, seed, bits):
    monkeypatch.setattr(phrases, "FILTER_BITS", bits)
    monkeypatch.setattr(phrases, "TRIGGER", 5)
    monkeypatch.setattr(phrases, "MOST", 11)
    rows = rows_of(seed)
    docs = spark.createDataFrame([(t, g, 0) for g, t in rows], "text string, lang string, n int")
    got = phrases.collocations(docs, "lang", least=12, best=40).collect()
    assert sorted(map(tuple, got)) == sorted(brute_force(rows, 12, 40))


def test_without_groups_and_without_rows(spark):
    docs = spark.createDataFrame([("red car. " * 3,), (None,)], "text string")
    assert [tuple(r) for r in phrases.collocations(docs, least=3).collect()] == [("und", 1, "red car", 3, 3, 3, 6, 1_000_000)]
    assert phrases.collocations(docs.limit(0)).count() == 0
