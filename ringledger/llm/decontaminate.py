"""Benchmark passages in training documents, found by winnowing.

Of every :data:`WINDOW` consecutive hashes of :data:`GRAM` words the smallest
(the last, if equal) is a text's fingerprint.  A span of :data:`SPAN` words
that a document and a benchmark item share covers one such window in both, so
both keep the same fingerprint at the same place of the span: joining
fingerprints misses no shared span.  A joined pair is then extended to the
spans around it, and only equal spans count.

Items of fewer words than a span are looked for as a whole, at every place.

Before the join, document fingerprints pass a bit map of the benchmark's
fingerprints.  Its size is fixed; a benchmark that fills it only lets more
fingerprints through to the join.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.llm import text as T
from ringledger.llm.text import number_rows
from ringledger.session import cut_lineage, ship_package

SPAN = 10  # shortest shared run of words that counts
GRAM = 5
WINDOW = SPAN - GRAM + 1
MAP_BITS = 24  # two to this power bits: 2 MB

_MARKS = "n_words long, marks array<struct<length: int, place: int, print: long, spans: array<long>>>"
_MARK = pa.struct([("length", pa.int32()), ("place", pa.int32()), ("print", pa.int64()), ("spans", pa.list_(pa.int64()))])


def _runs(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` words from each of ``starts``."""
    total = np.full(len(starts), length, np.uint64)
    for j, power in enumerate(T.powers(length + 1)[1:]):
        total += hashes[starts + j] * power
    return T.mix(total)


def _winnow(hashes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of the fingerprints; ``ends`` is each word's row end."""
    n = len(hashes)
    if n < SPAN:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = _runs(hashes, np.arange(n - GRAM + 1), GRAM)
    at = np.arange(n - SPAN + 1)
    least, place = grams[:len(at)].copy(), at.copy()
    for j in range(1, WINDOW):
        other = grams[j:j + len(at)]
        smaller = other <= least
        least[smaller] = other[smaller]
        place[smaller] = at[smaller] + j
    kept = np.zeros(n, bool)
    kept[place[at + SPAN <= ends[at]]] = True
    found = np.flatnonzero(kept)
    return found, grams[found]


def _marks(texts: pa.Array, lengths: list[int], bits: np.ndarray | None) -> pa.StructArray:
    """Word counts and fingerprints of a column of texts.

    ``lengths`` are the short lengths at which whole runs are looked up (in a
    benchmark item: only its own).  With ``bits``, fingerprints outside the
    bit map are left out.
    """
    counts, columns, sizes = [], [[], [], [], []], []
    for _, run in T.slices(texts):
        hashes, bounds = T.words(run, T.ALPHANUMERIC)
        ends = np.repeat(bounds[1:], np.diff(bounds))
        first = np.repeat(bounds[:-1], np.diff(bounds))
        found = []
        for length in (SPAN, *lengths):
            if length == SPAN:
                places, prints = _winnow(hashes, ends)
            else:
                places = np.flatnonzero(np.arange(len(hashes)) + length <= ends)
                if bits is None:
                    places = places[(ends - first)[places] == length]
                prints = _runs(hashes, places, length)
            if bits is not None:
                slot = (prints >> np.uint64(64 - MAP_BITS)).astype(np.int64)
                inside = (bits[slot >> 3] >> (slot & 7).astype(np.uint8)) & 1 == 1
                places, prints = places[inside], prints[inside]
            if length == SPAN:  # the spans that hold the gram, by where in them it starts; 0: outside the text
                spans = np.zeros((len(places), WINDOW), np.uint64)
                for j in range(WINDOW):
                    start = places - j
                    fits = (start >= first[places]) & (start + SPAN <= ends[places])
                    spans[fits, j] = _runs(hashes, start[fits], SPAN)
            else:
                spans = prints[:, None]
            found += [(p, length, v, s) for p, v, s in zip(places.tolist(), prints.view(np.int64).tolist(), spans.view(np.int64).tolist())]
        found.sort(key=lambda m: m[:2])
        counts.append(np.diff(bounds))
        sizes.append(np.diff(np.searchsorted([m[0] for m in found], bounds)))
        starts = first[[m[0] for m in found]] if found else []
        for column, values in zip(columns, ([m[1] for m in found], [m[0] - s for m, s in zip(found, starts)], [m[2] for m in found], [m[3] for m in found])):
            column += values
    offsets = np.concatenate([[0], *sizes]).cumsum().astype(np.int32)
    marks = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _MARK)], fields=list(_MARK))
    return pa.StructArray.from_arrays([pa.array(np.concatenate([[], *counts]).astype(np.int64)), pa.ListArray.from_arrays(pa.array(offsets), marks)], ["n_words", "marks"])


def _fingerprints(df: DataFrame, lengths: list[int], bits: np.ndarray | None, key: str) -> DataFrame:
    @F.arrow_udf(_MARKS)
    def marks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield _marks(batch, lengths, bits)

    ship_package(df.sparkSession)
    return cut_lineage(df.select(key, marks("text").alias("m")).select(key, "m.*"))


def _bit_map(prints: DataFrame) -> np.ndarray:
    """Bit map of the values of column ``print``, gathered in parts of fixed size."""
    slot = F.shiftrightunsigned("print", 64 - MAP_BITS) + 1  # buckets of 4 KB count from 1
    parts = prints.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    out = np.zeros(1 << (MAP_BITS - 3), np.uint8)
    for row in parts.toLocalIterator():
        own = np.frombuffer(row["bits"], np.uint8)
        out[(row["bucket"] - 1) * len(own):][:len(own)] = own
    return out


def find_contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """For each document, its words inside spans that benchmark items hold.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other
    columns are ignored.  Words are runs of ASCII letters and digits and of
    non-ASCII characters; A-Z count as a-z.  A span is :data:`SPAN`
    consecutive words of an item, or all words of a shorter one.

    Returns a row per document row: doc_id, n_words, n_hit (words inside any
    such span), items (sorted ids, as text, of the items with spans in it).
    A null or empty text has no words; an item without words or without id
    occurs nowhere.  With an empty benchmark nothing is hit.
    """
    items = _fingerprints(benchmark.select("item_id", "text"), list(range(1, SPAN)), None, "item_id")
    known = cut_lineage(items.filter("item_id is not null").select(F.col("item_id").cast("string").alias("item"), F.explode("marks").alias("m"))
                        .select("item", F.col("m.length").alias("length"), F.col("m.print").alias("print"), F.col("m.spans").alias("spans")).distinct())
    lengths = sorted(r[0] for r in known.filter(F.col("length") < SPAN).select("length").distinct().collect())
    marked = (_fingerprints(docs.select("doc_id", "text"), lengths, _bit_map(known), "doc_id")
              .withColumn("_row", F.monotonically_increasing_id()))

    hits = marked.filter(F.size("marks") > 0).select("_row", F.explode("marks").alias("m"))
    # a span that is equal in both starts as many words before the fingerprint in the document as in the item
    equal = F.filter(F.transform(F.arrays_zip(F.col("m.spans").alias("x"), F.col("spans").alias("y")),
                                 lambda p, j: F.when((p.x == p.y) & (p.x != 0), F.col("m.place") - j)), lambda s: s.isNotNull())
    found = (hits.join(known, (F.col("m.print") == F.col("print")) & (F.col("m.length") == F.col("length")))
             .select("_row", "item", "length", equal.alias("starts")).filter(F.size("starts") > 0))
    places = F.transform("starts", lambda s: F.sequence(s, s + F.col("length") - 1))
    per_doc = (found.select("_row", "item", F.array_distinct(F.flatten(places)).alias("places"))
               .groupBy("_row").agg(F.size(F.array_distinct(F.flatten(F.collect_set("places")))).cast("long").alias("n_hit"),
                                    F.array_sort(F.collect_set("item")).alias("items")))
    return marked.select("_row", "doc_id", "n_words").join(per_doc, "_row", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents, with all their columns, that hold no benchmark span.
    Each row is judged by its own text, whether or not it has a doc_id or
    shares it."""
    rows = number_rows(docs)
    hit = find_contamination(rows.select(F.col("row").alias("doc_id"), "kept.text"), benchmark).filter("n_hit > 0").select(F.col("doc_id").alias("row"))
    return rows.join(hit, "row", "left_anti").select("kept.*")


def report_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark contamination of all documents of a folder, with the ids of
    the items found as a digest."""
    found = find_contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
