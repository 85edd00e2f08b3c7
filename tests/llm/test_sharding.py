import random
from collections import Counter

from pyspark.sql import functions as F

from ringledger.llm.sharding import balanced_shards, equal_text_groups
from tests.llm.samples import documents


def test_even_counts_and_whole_groups(spark):
    texts = [f"t{random.Random(i).randrange(60)}" if i % 2 else f"own {i}" for i in range(803)] + [None, None, ""]
    dealt = balanced_shards(equal_text_groups(documents(spark, texts)), 8).collect()
    assert sorted(r["doc_id"] for r in dealt) == list(range(len(texts)))
    counts = Counter(r["shard"] for r in dealt)
    assert set(counts) == set(range(8)) and max(counts.values()) - min(counts.values()) <= 1
    assert all(sorted(r["slot"] for r in dealt if r["shard"] == s) == list(range(n)) for s, n in counts.items())
    places = {}
    for r in dealt:
        places.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert sum(len(p) > 1 for p in places.values()) <= 7  # one cut between two shards at most


def test_propagation_follows_links_through_several_groups(spark):
    # 16 rings of 25 documents, each linked with both neighbours
    rows = [(r * 25 + i, [r * 100 + i, r * 100 + (i + 1) % 25]) for r in range(16) for i in range(25)]
    docs = spark.createDataFrame(rows, "doc_id long, groups array<long>")
    shard = {r["doc_id"]: r["shard"] for r in balanced_shards(docs, 4, passes=8).collect()}
    cut = sum(shard[r * 25 + i] != shard[r * 25 + (i + 1) % 25] for r in range(16) for i in range(25))
    assert cut < 0.6 * 400  # at random, three quarters of the links are cut


def test_one_group_larger_than_a_shard_and_empty_table(spark):
    docs = equal_text_groups(documents(spark, ["same"] * 50 + ["other", None]))
    assert sorted(r["count"] for r in balanced_shards(docs, 4).groupBy("shard").count().collect()) == [13] * 4
    assert balanced_shards(docs.filter(F.lit(False)), 4).count() == 0
