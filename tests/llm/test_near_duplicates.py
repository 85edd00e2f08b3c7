import random

from ringledger.llm.components import connected_components
from ringledger.llm.decontaminate import drop_contaminated
from ringledger.llm.near_duplicates import drop_near_duplicates, near_duplicates
from tests.llm.samples import documents, odd_texts, prose, words


def brute_force(texts, similarity, k):
    sets = []
    for t in texts:
        w = words(t, r"[^\x20\x09-\x0D]+")
        sets.append({tuple(w[i:i + k]) for i in range(max(1, len(w) - k + 1))} if w else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and len(a & b) >= similarity * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return [len(s) for s in sets], group


def test_groups_equal_all_pairs(spark):
    rng = random.Random(1)
    texts = odd_texts()
    for _ in range(12):  # families of edited copies around the threshold
        base = prose(rng, rng.randint(20, 120)).split()
        for _ in range(rng.randint(1, 14)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = prose(rng, 1)
            texts.append(" ".join(copy))
    sizes, groups = brute_force(texts, 0.85, 3)
    got = {r["doc_id"]: r for r in near_duplicates(documents(spark, texts), 0.85, 3).collect()}
    assert [got[i]["n_shingles"] for i in range(len(texts))] == sizes
    assert [got[i]["component_id"] for i in range(len(texts))] == groups
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in got.values())


def test_one_of_each_group_stays_with_its_columns(spark):
    docs = documents(spark, ["a b c d e f", "a b c d e f", None, None, "g h i j k"])
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 3, 4]


def test_rows_without_or_with_a_shared_id_are_copies_too(spark):
    one, two, three = "a b c d e f", "g h i j k l", "m n o p q r"
    rows = [(None, one), (7, one), (3, one), (3, one), (None, one), (None, two), (None, two), (3, three), (None, None), (None, None)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(3, one), (None, two), (3, three), (None, None), (None, None)], key=str)


def test_empty_table(spark):
    assert near_duplicates(documents(spark, ["x"]).limit(0)).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3), (1, 0)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)}


def test_pages_of_one_template_do_not_meet(spark):
    rng = random.Random(9)
    template = prose(rng, 160)
    texts = [f"{template} {prose(rng, 40)}" for _ in range(1500)] + [f"{template} same end of the page"] * 2
    docs = documents(spark, texts)
    got = near_duplicates(docs, 0.85, 3)
    assert got.select("component_id").distinct().count() == 1501


def test_columns_named_like_inner_ones_survive(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", "mine", 5), (2, "a b c d e f", "gone", 6)], "doc_id long, text string, _row string, row int")
    assert [tuple(r) for r in drop_near_duplicates(docs).collect()] == [(1, "a b c d e f", "mine", 5)]
    assert drop_contaminated(docs, spark.createDataFrame([("x", "z z z")], "item_id string, text string")).columns == docs.columns
