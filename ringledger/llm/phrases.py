"""Frequent phrases by prefix-free parsing.

* Texts are cut into chunks where two neighbouring words hash to a trigger, so
  a passage gives the same chunks wherever it stands.  A chunk goes on for the
  words that a phrase from its last own word may need; phrases belong to the
  chunk that owns their first word and are counted once.
* Distinct chunks and their frequencies form the dictionary.  Phrases are
  counted inside distinct chunks and weighted by frequency.
* Words are counted first, by hash, then pairs of frequent words, then triples of
  frequent pairs.  Only phrases whose parts are frequent are written out as text.
  These three filters count in hash tables of fixed size, where phrases may share a
  place: when they fill up, more is written out, and the counts stay exact.

Phrases are then scored by how much more often their words stand together than
apart, with whole-number arithmetic.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import islice
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringledger.llm import text as T
from ringledger.session import checkpoint_dir, cut_lineage, ship_package

TRIGGER = 32  # chunks own about this many words
MOST = 256  # and never more than this
WORDS = 4  # longest phrase
FILTER_BITS = 28  # size of the bitmaps of frequent words, pairs and triples: 32 MB each
RANGE_BITS = 16  # places of a bitmap that are summed up together
HELD = 1 << 21  # places that a task counts before it hands them on
RUN_BYTES = 4 * T.SLICE_BYTES
SALT = 64  # parts in which a group's best rows are first picked

PIECE_END = np.zeros(256, bool)  # ends a piece of text; no phrase crosses it
PIECE_END[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
INSIDE = ~PIECE_END
INSIDE[[0x20, 0x09]] = False

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a run of texts: its bytes, hashes of all words, each row's bounds in
    them, where words start, and how many words follow each in its piece."""
    data, _ = T.as_bytes(texts)
    hashes, bounds, starts = T.located_words(texts, INSIDE)
    piece = np.cumsum(PIECE_END[data])[starts] if len(starts) else starts
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    last = np.flatnonzero(np.append((np.diff(piece) != 0) | (np.diff(row) != 0), True)) if len(starts) else starts
    return data, hashes, bounds, starts, np.repeat(last, np.diff(last, prepend=-1)) - np.arange(len(starts))


def _chunks(texts: pa.Array) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray]]:
    """Row, bytes and number of own words of all chunks, run by run."""
    for first, run in T.slices(texts):
        data, hashes, bounds, starts, following = _tokens(run)
        if not len(hashes):
            continue
        cut = T.mix(hashes + np.append(np.uint64(0), hashes[:-1]) * _BASE) % np.uint64(TRIGGER) == 0
        cut[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
        at = np.arange(len(cut))
        cut |= (at - np.maximum.accumulate(np.where(cut, at, 0))) % MOST == 0
        begin = np.flatnonzero(cut)
        end = np.append(begin[1:], len(cut))
        until = end - 1 + np.minimum(following[end - 1], WORDS - 1)  # last word, with the overlap
        low = starts[begin]
        # a chunk ends with its last word
        gap = np.append(~INSIDE[data], True)
        gaps = np.flatnonzero(gap)
        row = np.searchsorted(bounds, begin, "right") - 1
        edges = T.as_bytes(run)[1]
        high = np.minimum(gaps[np.searchsorted(gaps, starts[until])], edges[row + 1])
        whole = data.tobytes()
        yield first + row, [whole[a:b].lower() for a, b in zip(low.tolist(), high.tolist())], end - begin


def dictionary(docs: DataFrame) -> DataFrame:
    """Distinct chunks of column ``text`` by group: grp, chunk (UTF-8), own
    (number of words that count as starts) and n, its frequency."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(0)
            for row, chunks, own in _chunks(batch.column(1)):
                yield pa.RecordBatch.from_arrays([groups.take(pa.array(row)), pa.array(chunks, pa.binary()), pa.array(own.astype(np.int32))], ["grp", "chunk", "own"])

    return docs.select("grp", "text").mapInArrow(parse, "grp string, chunk binary, own int").groupBy("grp", "chunk", "own").agg(F.count("*").alias("n"))


def _group_hashes(groups: pa.Array) -> np.ndarray:
    coded = groups.dictionary_encode()
    own = [int.from_bytes(hashlib.blake2b(g.encode(), digest_size=8).digest(), "little") for g in coded.dictionary.to_pylist()]
    return np.array(own, np.uint64)[coded.indices.to_numpy(zero_copy_only=False)]


def _sums(keys: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct keys, the place of one of each, and their summed weights."""
    order = np.argsort(keys, kind="stable")
    ranked = keys[order]
    first = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1])) if len(keys) else order
    return ranked[first], order[first], np.add.reduceat(weights[order], first) if len(keys) else weights


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Batches of the dictionary, several at a time, as words: group by row, the
    run, its tokens, each word's row, weight (0 outside the own words), and the
    hash by group of the word."""
    def large() -> Iterator[pa.Table]:
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size > RUN_BYTES:
                yield pa.Table.from_batches(held)
                held, size = [], 0
        if held:
            yield pa.Table.from_batches(held)

    for table in large():
        groups, chunks = table.column("grp").combine_chunks(), table.column("chunk").combine_chunks().cast(pa.large_string())
        own, n = table.column("own").to_numpy(), table.column("n").to_numpy()
        for at, run in T.slices(chunks, RUN_BYTES):
            tokens = _tokens(run)
            _, hashes, bounds, *_ = tokens
            row = at + np.repeat(np.arange(len(run)), np.diff(bounds))
            place = np.arange(len(hashes)) - np.repeat(bounds[:-1], np.diff(bounds))
            weight = np.where(place < own[row], n[row], 0)
            yield groups, run, tokens, row, weight, T.mix(hashes + _group_hashes(groups)[row])


def _places(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> np.uint64(64 - bits)).astype(np.int64)


def _holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the places of the hashes are set in a bitmap."""
    place = _places(hashes, len(bitmap).bit_length() + 5)
    return (bitmap[place >> 6] >> (place & 63)) & 1 == 1


def _phrases(word: np.ndarray, hashes: np.ndarray, following: np.ndarray, filters: list[Broadcast]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For phrases of one word, of two and so on: the hash of the one that starts
    at each word, and whether it may be frequent by the filters of its parts and,
    if there is one, its own."""
    key, possible = word, np.ones(len(word), bool)
    for size in range(1, WORDS + 1):
        if size > 1:
            key = T.mix(key * _BASE + np.append(hashes[size - 1:], np.zeros(min(size - 1, len(hashes)), np.uint64)))
            possible = possible & np.append(possible[1:], False) & (following >= size - 1)
        if size <= len(filters):
            possible = possible & _holds(filters[size - 1].value, key)
        yield key, possible


def _packed(held: list[tuple[np.ndarray, np.ndarray]], least: int, low: int) -> pa.RecordBatch:
    """Counted places as one row per range of 2^``low``: the places in it and their counts, as
    bytes.  Counts end at ``least``, which is all that a filter asks for."""
    places, _, sums = _sums(*map(np.concatenate, zip(*held)))
    ranges = places >> low
    first = np.flatnonzero(np.diff(ranges, prepend=-1))

    def cut(values: np.ndarray) -> pa.Array:
        ends = (np.append(first, len(values)) * values.itemsize).astype(np.int32)
        return pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends), pa.py_buffer(values)])

    return pa.RecordBatch.from_arrays([pa.array(ranges[first].astype(np.int32)), cut((places & ((1 << low) - 1)).astype(np.uint16)),
                                       cut(np.minimum(sums, least).astype(np.min_scalar_type(least)))], ["range", "places", "counts"])


def _frequent(chunks: DataFrame, least: int, filters: list[Broadcast]) -> Broadcast:
    """Bitmap of the phrases that are one word longer than those of the last filter
    and occur ``least`` times."""
    bits, low = FILTER_BITS, min(RANGE_BITS, FILTER_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = []
        for _, _, (_, hashes, _, _, following), _, weight, word in _occurrences(batches):
            key, possible = next(islice(_phrases(word, hashes, following, filters), len(filters), None))
            own = possible & (weight > 0)
            places, _, sums = _sums(_places(key[own], bits), weight[own])
            held.append((places, sums))
            if sum(len(p) for p, _ in held) > HELD:
                yield _packed(held, least, low)
                held = []
        if held:
            yield _packed(held, least, low)

    def total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, sums = {}, None
        for batch in batches:  # in the order of ranges
            for at, places, counts in zip(*(column.to_pylist() for column in batch.columns)):
                if at not in found:
                    sums = np.zeros(1 << low, np.int64)
                sums[np.frombuffer(places, np.uint16)] += np.frombuffer(counts, np.min_scalar_type(least))
                found[at] = np.packbits(sums >= least, bitorder="little").tobytes()
        yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.int32()), pa.array(list(found.values()), pa.binary())], ["range", "bits"])

    counted = chunks.mapInArrow(count, "range int, places binary, counts binary")
    found = counted.repartition("range").sortWithinPartitions("range").mapInArrow(total, "range int, bits binary").toArrow()  # together one bitmap
    bitmap = np.zeros((1 << (bits - low), 1 << (low - 6)), np.int64)
    for at, bits in zip(found["range"].to_pylist(), found["bits"].to_pylist()):
        bitmap[at] = np.frombuffer(bits, np.int64)
    return chunks.sparkSession.sparkContext.broadcast(bitmap.ravel())


def _stored(chunks: DataFrame) -> DataFrame:
    """The dictionary as a compressed table beside the session's checkpoints."""
    path = f"{checkpoint_dir(chunks.sparkSession)}/chunks-{uuid4()}"
    chunks.write.option("compression", "zstd").parquet(path)
    return chunks.sparkSession.read.parquet(path)


def count_phrases(docs: DataFrame, least: int) -> DataFrame:
    """Phrases of one to four words that occur at least ``least`` times in a
    group: grp, phrase (words joined by spaces), size (words) and n.  The
    phrase of no words counts all words of the group, however few."""
    ship_package(docs.sparkSession)
    chunks = _stored(dictionary(docs))
    filters = []
    for _ in range(WORDS - 1):
        filters.append(_frequent(chunks, least, list(filters)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for groups, run, (data, hashes, _, starts, following), row, weight, word in _occurrences(batches):
            whole, gaps = data.tobytes(), np.flatnonzero(np.append(~INSIDE[data], True))
            edges = T.as_bytes(run)[1]
            for size, (key, possible) in enumerate(_phrases(word, hashes, following, filters), 1):
                at = np.flatnonzero(possible & (weight > 0))
                _, one, sums = _sums(key[at], weight[at])
                first = at[one]
                last = first + size - 1
                ends = np.minimum(gaps[np.searchsorted(gaps, starts[last])], edges[np.searchsorted(edges, starts[last], "right")]) if len(first) else first
                texts = [b" ".join(whole[a:b].split()) for a, b in zip(starts[first].tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays([groups.take(pa.array(row[first])), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(np.full(len(first), size, np.int32)), pa.array(sums)], ["grp", "phrase", "size", "n"])
            _, one, sums = _sums(_group_hashes(groups)[row], weight)
            yield pa.RecordBatch.from_arrays([groups.take(pa.array(row[one])), pa.array([""] * len(one), pa.string()), pa.array(np.zeros(len(one), np.int32)), pa.array(sums)], ["grp", "phrase", "size", "n"])

    return (chunks.mapInArrow(count, "grp string, phrase string, size int, n long").groupBy("grp", "phrase", "size").agg(F.sum("n").alias("n"))
            .filter((F.col("n") >= least) | (F.col("size") == 0)))


def _part(first: str, words: str) -> F.Column:
    """Words of ``phrase`` from place ``first`` on (from 1), joined."""
    return F.expr(f"array_join(slice(split(phrase, ' '), {first}, {words}), ' ')")


def collocations(docs: DataFrame, group: str | None = None, least: int = 30, best: int = 2000, covered: int = 80) -> DataFrame:
    """Phrases of two to four words that belong together, the best of each group.

    ``docs`` has ``text`` and, if named, a string column ``group`` (null counts
    as ``und``).  A-Z are lower-cased; phrases lie between ``. , ; : ! ?`` and
    line ends.  A phrase counts if it occurs ``least`` times (two at least).  Its
    score compares its count ``a`` with the counts ``l`` and ``r`` of the parts
    on both sides of its weakest cut: floor(2000000 * a / (l + r)).  Left out is
    a phrase of which ``covered`` percent lie in one longer frequent phrase.

    Returns grp, rank, phrase, a, l, r, n (all words of the group) and score;
    equal scores go by ``a``, then by phrase.  Null and empty texts have no
    words, repeated rows count each, and an empty table gives no rows.
    """
    docs = docs.select(F.coalesce(F.col(group).cast("string") if group else F.lit(None), F.lit("und")).alias("grp"), "text")
    counts = cut_lineage(count_phrases(docs, least))
    phrases = counts.filter("size > 1").select("grp", "phrase", "size", F.col("n").alias("a"))
    part = lambda name, n: counts.filter("size > 0").select("grp", F.col("phrase").alias(name), F.col("n").alias(n))
    ratio = F.expr("cast(2000000 as decimal(10,0)) * cast(a as decimal(19,0)) div (cast(l as decimal(19,0)) + cast(r as decimal(19,0)))")
    scored = (phrases.withColumn("k", F.explode(F.expr("sequence(1, size - 1)")))
              .select("*", _part("1", "k").alias("head"), _part("k + 1", "size - k").alias("rest"))
              .join(part("head", "l"), ["grp", "head"]).join(part("rest", "r"), ["grp", "rest"]).withColumn("score", ratio)
              .groupBy("grp", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = (phrases.filter("size > 2").withColumn("words", F.explode(F.expr("sequence(2, size - 1)")))
             .withColumn("first", F.explode(F.expr("sequence(1, size - words + 1)")))
             .select("grp", _part("first", "words").alias("phrase"), "a").groupBy("grp", "phrase").agg(F.max("a").alias("longer")))
    wide = lambda c: F.col(c).cast("decimal(19,0)")
    kept = (scored.join(inner, ["grp", "phrase"], "left").filter(F.col("longer").isNull() | (100 * wide("longer") < covered * wide("a")))
            .select("grp", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    order = [F.desc("score"), F.desc("a"), "phrase"]
    some = (kept.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(SALT))).withColumn("rank", F.row_number().over(Window.partitionBy("grp", "salt").orderBy(*order)))
            .filter(F.col("rank") <= best))  # bounds what the next window holds of a group
    ranked = some.withColumn("rank", F.row_number().over(Window.partitionBy("grp").orderBy(*order)).cast("long")).filter(F.col("rank") <= best)
    total = counts.filter("size = 0").select("grp", "n")
    return ranked.join(total, "grp").select("grp", "rank", "phrase", "a", "l", "r", "n", "score")


def language_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents of a folder."""
    return collocations(spark.read.parquet(f"{root}/documents.parquet"), "lang").withColumnRenamed("grp", "lang")
