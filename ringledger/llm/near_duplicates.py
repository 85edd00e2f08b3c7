"""Near-duplicate documents by an inverted join of MinHash coordinates.

A text is the set of its distinct word shingles and gets a signature: for
each of many hash functions the smallest value in the set.  Two sets of similarity
``s`` agree in each coordinate with probability ``s``.

* Texts with equal sets form one class from the start.
* Every coordinate-value pair is a posting.  Two signatures that agree in at
  least ``matches`` places must share a posting among the
  ``coordinates - matches + 1`` rarest of each, so only these are posted and
  the long lists, which boilerplate causes, are skipped.
* Each posting names its most typical member leader.  Members are checked
  against their leaders, which links most of every large group in a number of
  checks linear in its size.
* Texts in postings that still have several parts are posted again under their
  rarest shingles.  Of two similar sets the smaller one has a common shingle among
  very few of these, which tells copies from pages of one template.  Of each of
  these postings, all members outside its main part meet all members.
* Where members meet, the coordinates in which they agree are counted, and only
  pairs above the threshold are compared on their full sets.

No pair that could still join two parts is left out, so the components are those
of all pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from math import comb

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.llm import text as T
from ringledger.llm.components import connected_components
from ringledger.llm.text import number_rows
from ringledger.session import cut_lineage, ship_package

COORDINATES = 32  # of every text
FINE = 128  # of texts that share postings
MISSED = 1e-6  # accepted chance that a pair just at the threshold agrees in too few places
CELL = 1 << 20  # shingles of either side that are compared in one task at a time
COLUMNS = 2048  # shingles that one matrix product covers

_rng = np.random.default_rng(97)
_XOR = _rng.integers(0, 1 << 63, FINE, dtype=np.uint64)
_TIMES = _rng.integers(0, 1 << 63, FINE, dtype=np.uint64) | np.uint64(1)

_SKETCH = pa.struct([("n_shingles", pa.int64()), ("set_key", pa.binary()), ("signature", pa.list_(pa.int64()))])


def matches_needed(similarity: float, coordinates: int) -> int:
    """Least number of equal coordinates that a pair of ``similarity`` has
    but for a chance of :data:`MISSED`."""
    missed, n = 0.0, 0
    while True:
        missed += comb(coordinates, n) * similarity ** n * (1 - similarity) ** (coordinates - n)
        if missed > MISSED:
            return max(n, 1)
        n += 1


def _sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of every text."""
    for _, run in T.slices(texts):
        values, bounds = T.shingles(*T.words(run, T.NOT_SPACE), k)
        for i in range(len(run)):
            yield np.unique(values[bounds[i]:bounds[i + 1]])


def _signature(own: np.ndarray, coordinates: int) -> np.ndarray:
    """Place and smallest value of each coordinate as one number; empty for
    an empty set."""
    if not len(own):
        return np.zeros(0, np.int64)
    least = np.array([((own ^ x) * m).min() for x, m in zip(_XOR[:coordinates], _TIMES)])
    return (np.arange(coordinates, dtype=np.int64) << 32) + (least >> np.uint64(32)).astype(np.int64)


def sketch(text: Column | str, k: int) -> Column:
    """Size, digest and MinHash signature of a text's shingle set."""

    @F.arrow_udf("n_shingles long, set_key binary, signature array<long>")
    def sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            sizes, keys, signatures = [], [], []
            for own in _sets(batch, k):
                sizes.append(len(own))
                keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                signatures.append(_signature(own, COORDINATES))
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()), pa.array(signatures, pa.list_(pa.int64()))],
                fields=list(_SKETCH))

    ship_package(SparkSession.active())
    return sketches(text)


def shingle_set(text: Column | str, k: int) -> Column:
    """A text's distinct shingle hashes, sorted, as 64-bit integers, and its
    signature of :data:`FINE` coordinates, as 32-bit values."""

    @F.arrow_udf("shingles binary, fine binary")
    def sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            own = list(_sets(batch, k))
            yield pa.StructArray.from_arrays([pa.array([o.tobytes() for o in own], pa.binary()), pa.array([_signature(o, FINE).astype(np.uint32).tobytes() for o in own], pa.binary())],
                                             ["shingles", "fine"])

    ship_package(SparkSession.active())
    return sets(text)


def _each_shingle(shingles: str) -> Column:
    @F.arrow_udf("array<long>")
    def unpacked(sets: pa.Array) -> pa.Array:
        return pa.array([np.frombuffer(s, np.int64) for s in sets.to_pylist()], pa.list_(pa.int64()))

    return unpacked(shingles)


def _post(coordinates: DataFrame, probed: Column, indexed: Column) -> DataFrame:
    """The postings to look at: of each text its rarest coordinates, ``probed`` of
    them; the first ``indexed`` are marked.

    ``coordinates`` has id, n_shingles, size (the text's number of coordinates) and
    coordinate.  Coordinates that no other text has take their places before all
    others and are not returned, and neither is a text without any other."""
    shared = coordinates.groupBy("coordinate").agg(F.count("*").alias("n")).filter("n > 1")
    own = F.col("size") - F.size("found")
    return cut_lineage(coordinates.join(shared, "coordinate").groupBy("id", "n_shingles", "size")
                       .agg(F.sort_array(F.collect_list(F.struct("n", "coordinate"))).alias("found"), F.sum(F.log("n")).alias("typical"))
                       .filter(probed > own).select("id", "n_shingles", "typical", (indexed - own).alias("marked"),
                                                    F.posexplode(F.slice("found.coordinate", F.lit(1), (probed - own).cast("int"))).alias("place", "coordinate"))
                       .withColumn("marked", F.col("place") < F.col("marked")).drop("place"))


def _divided(posted: DataFrame) -> DataFrame:
    """Members of postings with several components, and the posting's main one:
    side."""
    main = (posted.groupBy("coordinate", "component").agg(F.count("*").alias("n"), F.max("marked").alias("marked"))
            .groupBy("coordinate").agg(F.count("*").alias("parts"), F.max("marked").alias("marked"), F.max(F.struct("n", "component")).alias("top"))
            .filter("parts > 1 and marked").select("coordinate", F.col("top.component").alias("side")))
    return posted.join(main, "coordinate").select("side", "id", "n_shingles", "component").distinct()


def _links(groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Similar pairs within groups, enough of them to connect whatever all
    similar pairs connect: ``x``, ``y``.

    ``groups`` has side (the group), id, n_shingles, component, and the flags a
    and b: members with ``a`` are compared with members with ``b``, unless they
    are of one component already.  A group is dealt over a grid of cells whose
    sets stay below a fixed size, so a set travels once per cell and not once
    per pair.  Inside a cell equal coordinates are counted, and what agrees in
    enough of them is compared in one matrix product.
    """
    percent, matches = round(similarity * 100), matches_needed(similarity, FINE)
    weight = F.col("n_shingles") + CELL // 2048  # also bounds the number of very small sets
    blocks = groups.groupBy("side").agg(*[F.ceil(F.sum(F.when(F.col(x), weight).otherwise(0)) / CELL).alias(f"{x}_blocks") for x in "ab"])
    every = lambda n: F.sequence(F.lit(0).cast("long"), F.col(n) - 1)
    own = lambda n: F.array(F.pmod(F.xxhash64("id"), F.col(n)))
    split = groups.join(blocks, "side").filter("a_blocks > 0 and b_blocks > 0")
    dealt = (split.filter("a").select("side", "id", "component", F.lit(True).alias("left"), own("a_blocks").alias("i"), every("b_blocks").alias("j"))
             .unionByName(split.filter("b").select("side", "id", "component", F.lit(False).alias("left"), every("a_blocks").alias("i"), own("b_blocks").alias("j")))
             .withColumn("i", F.explode("i")).withColumn("j", F.explode("j"))
             .select(F.xxhash64("side", "i", "j").alias("cell"), "id", "component", "left"))

    def compare(cell: pd.DataFrame) -> pd.DataFrame:
        found, parent = [], {}

        def root(x: int) -> int:
            while parent.get(x, x) != x:
                x = parent[x]
            return x

        sides = [cell[cell["left"]], cell[~cell["left"]]]
        if all(map(len, sides)):
            left, right = [np.frombuffer(b"".join(s["fine"]), np.uint32).reshape(len(s), -1) for s in sides]
            near = np.array([(right == one).sum(1) >= matches for one in left])
            near &= sides[0]["component"].to_numpy()[:, None] != sides[1]["component"].to_numpy()
            sides = [s[near.any(1 - axis)] for axis, s in enumerate(sides)]
        if all(map(len, sides)):
            common, sizes = _intersections(*[[np.frombuffer(s, np.uint64) for s in x["shingles"]] for x in sides])
            (x, y), (own, other) = [s["id"].to_numpy() for s in sides], [s["component"].to_numpy() for s in sides]
            alike = (100 * common >= percent * (sizes[0][:, None] + sizes[1] - common)) & near[near.any(1)][:, near.any(0)]
            for i in np.flatnonzero(alike.any(1)):
                js = np.flatnonzero(alike[i])
                for j in js[np.unique(other[js], return_index=True)[1]]:
                    if root(own[i]) != root(other[j]):
                        parent[root(own[i])] = root(other[j])
                        found.append((x[i], y[j]))
        return pd.DataFrame(found, columns=["x", "y"], dtype="int64")

    return dealt.join(sets, "id").groupBy("cell").applyInPandas(compare, "x long, y long")


def _intersections(*sides: list[np.ndarray]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Sizes of the intersections of all sets of two lists, and of the sets."""
    sizes = [np.array(list(map(len, side))) for side in sides]
    flat = [np.concatenate(side) for side in sides]
    shared = np.intersect1d(*map(np.unique, flat), assume_unique=True)
    places = []
    for values, size in zip(flat, sizes):
        at = np.searchsorted(shared, values)
        inside = shared[np.minimum(at, len(shared) - 1)] == values if len(shared) else np.zeros(len(values), bool)
        places.append((np.repeat(np.arange(len(size)), size)[inside], at[inside]))
    common = np.zeros([len(s) for s in sizes])
    for start in range(0, len(shared), COLUMNS):
        parts = []
        for (row, at), size in zip(places, sizes):
            part = np.zeros((len(size), COLUMNS), np.float32)
            now = (at >= start) & (at < start + COLUMNS)
            part[row[now], at[now] - start] = 1
            parts.append(part)
        common += parts[0] @ parts[1].T
    return common, sizes


def near_duplicates(docs: DataFrame, similarity: float = 0.8, k: int = 5) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at
    least ``similarity`` (in whole percent), directly or through others.

    ``docs`` has ``doc_id`` (long) and ``text``; other columns are ignored.
    Returns per row doc_id, n_shingles, component_id (smallest doc_id of the
    group) and kept (whether the document is that one).  A null or empty text
    has no shingles and is linked with nothing; a text of fewer than ``k``
    words is one shingle.  Rows that share a doc_id are one document.  A row
    without doc_id belongs to the group of its text but never stands for it,
    and is kept only if it has no other member.  Empty tables give no rows.
    """
    docs = docs.select("doc_id", "text")
    sketches = cut_lineage(docs.select("doc_id", sketch("text", k).alias("s")).select("doc_id", "s.*"))
    classes = (sketches.filter("n_shingles > 0 and doc_id is not null")
               .groupBy("set_key").agg(F.min(F.struct("doc_id", "n_shingles", "signature")).alias("s")).select("set_key", "s.*"))

    rarest = F.lit(COORDINATES - matches_needed(similarity, COORDINATES) + 1)
    posted = _post(classes.select(F.col("doc_id").alias("id"), "n_shingles", F.lit(COORDINATES).alias("size"), F.explode("signature").alias("coordinate")), rarest, rarest)
    sets = cut_lineage(docs.withColumnRenamed("doc_id", "id").join(posted.select("id").distinct(), "id", "left_semi")
                       .select("id", shingle_set("text", k).alias("s")).select("id", "s.*").dropDuplicates(["id"]))

    # every member of a posting against the most typical one
    leaders = (posted.groupBy("coordinate").agg(F.count("*").alias("n"), F.max(F.struct("typical", "id")).alias("top"))
               .filter("n > 1").select("coordinate", F.col("top.id").alias("side")))
    led = (posted.join(leaders, "coordinate").select("side", "id", "n_shingles", F.col("id").alias("component")).distinct()
           .select("*", (F.col("id") != F.col("side")).alias("a"), (F.col("id") == F.col("side")).alias("b")))
    links = cut_lineage(_links(led, sets, similarity))

    # texts whose postings still have several components: posted anew, then all members outside a posting's main one against all members
    grouped = posted.join(connected_components(links).withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_ = cut_lineage(_divided(grouped).select("id", "n_shingles", "component").distinct())
    percent = round(similarity * 100)
    least = F.expr(f"({percent} * size + 99) div 100")  # common shingles with any similar set
    more = F.expr(f"({2 * percent} * size + {99 + percent}) div {100 + percent}")  # and with one that is not smaller
    again = _post(open_.join(sets, "id").select("id", "n_shingles", F.col("n_shingles").alias("size"), F.explode(_each_shingle("shingles")).alias("coordinate")),
                  F.col("size") - least + 1, F.col("size") - more + 1)
    apart = (_divided(again.join(open_.select("id", "component"), "id"))
             .select("*", (F.col("component") != F.col("side")).alias("a"), F.lit(True).alias("b")))
    links = links.unionByName(_links(apart, sets, similarity))

    grouped = connected_components(links)
    groups = (classes.select("set_key", F.col("doc_id").alias("node")).join(grouped, "node", "left")
              .select("set_key", F.coalesce("component", "node").alias("_component")))
    return (sketches.select("doc_id", "n_shingles", "set_key").join(groups, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("_component", "doc_id")).otherwise(F.col("doc_id")).alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.8, k: int = 5) -> DataFrame:
    """The documents, with all their columns, but of each group of near
    duplicates only the row of smallest doc_id.  Every row counts by itself:
    rows may share a doc_id, and one without doc_id stays only where its group
    has no row with one."""
    rows = number_rows(docs)
    groups = near_duplicates(rows.select(F.col("row").alias("doc_id"), "kept.text"), similarity, k).select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    kept = groups.join(rows.select("row", "kept.doc_id"), "row").groupBy("component_id").agg(first.alias("first")).select("first.row")
    return rows.join(kept, "row", "left_semi").select("kept.*")


def group_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents of a folder: three-word
    shingles, at least 85 % of them common."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), 0.85, 3)
