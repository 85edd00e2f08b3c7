"""Document fingerprints: bottom-k sketches of shingle hashes.

A fingerprint holds the :data:`KEPT` smallest distinct hashes of a text's word
shingles.  The fingerprint of a whole follows from those of its parts
(:func:`merge`), and two fingerprints estimate how much two texts have in
common, how much of one is in the other and how many distinct shingles there
are - exactly, if neither text has more than :data:`KEPT` of them.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.llm import text as T
from ringledger.session import ship_package

KEPT = 128
WORDS = 5  # words in a shingle
BITS = 48  # of a stored hash: eight characters


def sketches(texts: pa.Array) -> list[np.ndarray]:
    """Fingerprint of every text of a column.  Null and empty texts have an
    empty one; a text of fewer than :data:`WORDS` words is one shingle."""
    out = []
    for _, run in T.slices(texts):
        values, bounds = T.shingles(*T.words(run, T.NOT_SPACE), WORDS)
        values = values >> np.uint64(64 - BITS)
        out += [np.unique(values[a:b])[:KEPT] for a, b in zip(bounds[:-1], bounds[1:])]
    return out


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Fingerprint of two sets of shingles together."""
    return np.union1d(a, b)[:KEPT]


def _comparable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes both fingerprints know about: up to the smaller limit."""
    limit = min([x[-1] for x in (a, b) if len(x) == KEPT], default=None)
    return (a, b) if limit is None else (a[a <= limit], b[b <= limit])


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated shingles in common, as a share of all; 1 for two empty texts."""
    a, b = _comparable(a, b)
    common = np.intersect1d(a, b, assume_unique=True).size
    every = len(a) + len(b) - common
    return common / every if every else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the first text's shingles that the second has; 1 if
    the first has none."""
    a, b = _comparable(a, b)
    return np.intersect1d(a, b, assume_unique=True).size / len(a) if len(a) else 1.0


def distinct(a: np.ndarray) -> float:
    """Estimated number of distinct shingles."""
    return float(len(a)) if len(a) < KEPT else (KEPT - 1) * 2.0 ** BITS / float(a[-1])


def written(a: np.ndarray) -> str:
    """A fingerprint as text: eight characters per hash, smallest first."""
    return base64.b64encode(a.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 8 - BITS // 8:].tobytes()).decode()


def read(a: str) -> np.ndarray:
    """The fingerprint that :func:`written` wrote."""
    own = np.frombuffer(base64.b64decode(a), np.uint8).reshape(-1, BITS // 8)
    return np.pad(own, ((0, 0), (8 - BITS // 8, 0))).reshape(-1).view(">u8").astype(np.uint64)


def with_next(docs: DataFrame) -> DataFrame:
    """Sort documents by descending doc_id into partitions in which every
    document is followed by its successor.

    Returns doc_id, text and ``borrowed``.  A borrowed row repeats the first
    document of the following partition (after the last: of the first one) and
    only serves its predecessor.  The text moves once.  Rows without doc_id
    come last, equal doc_ids are ordered by their text.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select("doc_id", "text")
    limits = docs.select(F.percentile_approx("doc_id", [i / parts for i in range(1, parts)] or [0.5], 10_000)).first()[0] or []
    limits = np.unique(np.array(limits, np.int64))

    @F.arrow_udf("int")
    def block(ids: pa.Array) -> pa.Array:
        return pa.array(len(limits) - np.searchsorted(limits, ids.fill_null(-1 << 63).to_numpy(zero_copy_only=False)), pa.int32())

    # the first document of each partition: one number per partition
    tops = {r["part"]: r["top"] for r in docs.select("doc_id", block("doc_id").alias("part")).groupBy("part").agg(F.max("doc_id").alias("top")).collect()}
    order = sorted(tops)
    lends = {tops[p]: order[i - 1] for i, p in enumerate(order) if tops[p] is not None}
    lent = F.lit(None).cast("int")
    if lends:
        known = spark.createDataFrame([(k, v) for k, v in lends.items()], "first long, lender int")
        docs = docs.join(F.broadcast(known), F.col("doc_id") == F.col("first"), "left")
        lent = F.col("lender")
    rows = (docs.select("doc_id", "text", F.explode(F.array(F.struct(block("doc_id").alias("part"), F.lit(False).alias("borrowed")),
                                                             F.struct(lent.alias("part"), F.lit(True).alias("borrowed")))).alias("at"))
            .select("doc_id", "text", "at.*").filter("part is not null"))
    return rows.repartitionById(len(limits) + 1, "part").sortWithinPartitions("borrowed", F.desc_nulls_last("doc_id"), "text").drop("part")


_RESULT = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double, shingles double"


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document, the next one and a mixture of both.

    The next document is the one of the next smaller doc_id (after the last:
    the first).  The mixture replaces the last half of the characters, rounded
    down, by as many (or all) from the start of the next text.  Returns per
    row doc_id, n_chars, edited_sha256 (digest of the mixture), fingerprint,
    edited_fingerprint, near_edited and near_next (resemblance to the mixture
    and to the next text) and shingles (estimated distinct ones).  A null text
    counts as empty.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[tuple] = []  # the last row so far, whose successor is yet to come
        for batch in batches:
            texts = pa.array([], pa.large_string())
            for at, texts in T.slices(batch["text"]):
                part = batch.slice(at, len(texts))
                own = list(zip(part["doc_id"].to_pylist(), texts.to_pylist(), part["borrowed"].to_pylist(), sketches(texts)))
                rows = kept + own
                kept = own[-1:]
                yield result(rows[:-1], rows[1:])
        if kept and not kept[0][2]:  # nothing to borrow: no document has an id
            yield result(kept, kept)

    def result(rows: list[tuple], after: list[tuple]) -> pa.RecordBatch:
        pairs = [(r, n) for r, n in zip(rows, after) if not r[2]]
        edited = [text[:len(text) - len(text) // 2] + n[1][:len(text) // 2] for (_, text, _, _), n in pairs]
        marks = sketches(pa.array(edited, pa.string()))
        columns = [
            pa.array([r[0] for r, _ in pairs], pa.int64()), pa.array([len(r[1]) for r, _ in pairs], pa.int64()),
            pa.array([hashlib.sha256(e.encode("utf-8", "replace")).hexdigest() for e in edited], pa.string()),
            pa.array([written(r[3]) for r, _ in pairs], pa.string()), pa.array([written(m) for m in marks], pa.string()),
            pa.array([resemblance(r[3], m) for (r, _), m in zip(pairs, marks)], pa.float64()),
            pa.array([resemblance(r[3], n[3]) for r, n in pairs], pa.float64()),
            pa.array([distinct(r[3]) for r, _ in pairs], pa.float64())]
        return pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in _RESULT.split(", ")])

    ship_package(docs.sparkSession)
    return with_next(docs).mapInArrow(compare, _RESULT)


def fingerprint_documents(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents of a folder, and how near each is to an
    edited version and to its neighbour."""
    return compare_with_edits(spark.read.parquet(f"{root}/documents.parquet"))
