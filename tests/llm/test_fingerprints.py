import hashlib
import random

import numpy as np
import pyarrow as pa

from ringledger.llm import fingerprints as fp
from tests.llm.samples import documents, odd_texts, prose


def test_parts_merge_and_estimates_hold():
    rng = random.Random(9)
    a, b = [[prose(rng, 5) for _ in range(3000)] for _ in range(2)]
    b[:1500] = a[:1500]
    sets = [np.unique(np.array([fp.sketches(pa.array([s]))[0][0] for s in x])) for x in (a, b)]
    one, two = (s[:fp.KEPT] for s in sets)
    assert fp.merge(one, two).tolist() == np.union1d(*sets)[:fp.KEPT].tolist()
    assert abs(fp.resemblance(one, two) - 1 / 3) < 0.15 and abs(fp.containment(one, two) - 0.5) < 0.15
    assert abs(fp.distinct(one) - 3000) < 900
    assert fp.read(fp.written(one)).tolist() == one.tolist()


def test_next_documents_and_edits(spark):
    texts = odd_texts() + [prose(random.Random(i), 30) for i in range(40)]
    got = {r["doc_id"]: r for r in fp.compare_with_edits(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""  # before the first comes the last
        half = len(text) // 2
        edited = text[:len(text) - half] + after[:half]
        assert got[i]["n_chars"] == len(text)
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert got[i]["near_next"] == 1 if text == after else True
        assert 0 <= got[i]["near_edited"] <= 1
    assert got[6]["fingerprint"] == got[7]["fingerprint"]


def test_rows_without_id_and_empty_table(spark):
    rows = spark.createDataFrame([(None, "a b"), (None, None)], "doc_id long, text string")
    assert fp.compare_with_edits(rows).count() == 2
    assert fp.compare_with_edits(rows.limit(0)).count() == 0
