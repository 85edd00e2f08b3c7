"""Periodic runs of words, found on a grammar of the repetitive text.

A run is a stretch of consecutive words that repeats with its smallest period
at least :data:`REPEATS` times and that no neighbouring word extends.

* Every pair of adjacent words inside a run occurs three times or more in its
  document, so only stretches of such pairs are looked at.
* These are compressed by Re-Pair: in each pass the pairs that are more
  frequent than their neighbours are replaced by new symbols, until one symbol
  is left of each stretch.  Symbols are shared by all documents of a batch.
* The smallest symbol that holds a run joins two parts inside it.  So each
  symbol is searched once, for runs across its own join.
* The runs are placed wherever their symbol was derived, and parts of one run
  that several symbols found are merged.

Work is bounded by a batch; a run never crosses documents.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.llm import text as T
from ringledger.session import ship_package

REPEATS = 4  # a run has this many periods at least
LEAST = 6  # and this many words

_BASE = np.uint64(0x9E3779B97F4A7C15)


def _codes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """One 64-bit value for each pair of numbers below ``2 ** 32``."""
    return left.astype(np.uint64) << np.uint64(32) | right.astype(np.uint64)


def _repetitive(hashes: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all words that may lie in a run, and the stretch of each."""
    at, stretch = np.arange(len(hashes)), row
    while len(at):
        pair = T.mix(hashes[at[:-1]] * _BASE + hashes[at[1:]]) + row[at[:-1]].astype(np.uint64) * _BASE
        joined = stretch[:-1] == stretch[1:]
        _, which, count = np.unique(pair[joined], return_inverse=True, return_counts=True)
        joined[joined] = count[which] >= REPEATS - 1
        starts = np.flatnonzero(np.concatenate([[True], ~joined]))
        sizes = np.diff(np.append(starts, len(at)))
        keep = np.repeat(sizes >= LEAST, sizes)
        after = np.repeat(np.arange(len(sizes)), sizes)[keep]
        if keep.all():
            return at, after
        at, stretch = at[keep], after
    return at, stretch


def _grammar(word: np.ndarray, stretch: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Re-Pair in passes.  Yields for the symbols of each pass: the number of
    the symbol at each place where it is derived, that place, and by symbol the
    length of its left part and its whole length."""
    symbol, place, size = word, np.arange(len(word)), np.ones(len(word), np.int64)
    fresh = int(word.max(initial=0)) + 1
    while True:
        joined = np.flatnonzero(stretch[:-1] == stretch[1:])
        if not len(joined):
            return
        pairs, which, count = np.unique(_codes(symbol[joined], symbol[joined + 1]), return_inverse=True, return_counts=True)
        # frequent pairs first, by powers of two; a hash settles the rest, which keeps the number of passes small
        order = np.lexsort([T.mix(pairs), np.frexp(count)[1]])
        rank = np.empty(len(pairs), np.int64)
        rank[order] = np.arange(1, len(pairs) + 1)
        ranks = np.zeros(len(symbol) + 1, np.int64)  # ranks[i + 1]: of the pair that starts at i; 0: none
        ranks[joined + 1] = rank[which]
        # a repeated symbol gives equal pairs in a row: every second one is taken
        begins = np.flatnonzero(np.diff(ranks, prepend=-1))
        lengths = np.diff(np.append(begins, len(ranks)))
        top = ranks[begins]
        best = (top > 0) & (top > np.append(0, top[:-1])) & (top > np.append(top[1:], 0))
        offset = np.arange(len(ranks)) - np.repeat(begins, lengths)
        chosen = np.flatnonzero(np.repeat(best, lengths) & (offset % 2 == 0)) - 1
        used, number = np.unique(ranks[chosen + 1], return_inverse=True)
        one = np.empty(len(used), np.int64)
        one[number] = chosen
        yield number, place[chosen], size[one], size[one] + size[one + 1]
        symbol, size = symbol.copy(), size.copy()
        size[chosen] += size[chosen + 1]
        symbol[chosen] = fresh + number
        fresh += len(used)
        keep = np.ones(len(symbol), bool)
        keep[chosen + 1] = False
        symbol, place, size, stretch = symbol[keep], place[keep], size[keep], stretch[keep]


def _equal(word: np.ndarray, i: int, j: int, most: int, step: int) -> int:
    """Number of equal words from ``i`` and ``j`` on, at most ``most``, to the
    right (``step`` 1) or to the left (-1)."""
    done, width = 0, 16
    while done < most:
        width = min(width, most - done)
        if step > 0:
            differ = word[i + done:i + done + width] != word[j + done:j + done + width]
        else:
            differ = (word[i - done - width + 1:i - done + 1] != word[j - done - width + 1:j - done + 1])[::-1]
        first = int(differ.argmax())
        if differ[first]:
            return done + first
        done += width
        width *= 4
    return done


def _across(word: np.ndarray, after: np.ndarray, before: np.ndarray, start: int, join: int, end: int) -> list[tuple[int, int, int]]:
    """Runs inside ``word[start:end]`` that hold both words at ``join``:
    start, end and period.  The pair of words there recurs one period later or
    earlier, so only the distances to its other places are tried."""
    found: list[tuple[int, int, int]] = []
    most = (end - start) // REPEATS
    pair = join - 1
    for links in (after, before):
        other = int(links[pair])
        while start <= other < end - 1 and abs(other - pair) <= most:
            period, low = abs(other - pair), min(other, pair)
            if not any(period % p == 0 and s <= start and e >= end for s, e, p in found):
                s = low + 1 - _equal(word, low, low + period, low - start + 1, -1)
                e = low + period + _equal(word, low, low + period, end - low - period, 1)
                if e - s >= max(LEAST, REPEATS * period) and not any(period % p == 0 and a <= s and e <= b for a, b, p in found):
                    found.append((s, e, period))
            other = int(links[other])
    return found


def find_runs(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """All runs of many word sequences: row, start, length and period, sorted
    in this order but with the period before the length.

    ``hashes`` has a number for each word, ``bounds`` each row's bounds in it.
    """
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at, stretch = _repetitive(hashes, row)
    if not len(at):
        return (np.zeros(0, np.int64),) * 4
    word = np.unique(hashes[at], return_inverse=True)[1]
    # the next and the last place of each pair of words
    order = np.lexsort([np.arange(len(word) - 1), _codes(word[:-1], word[1:])])
    same = np.diff(_codes(word[:-1], word[1:])[order]) == 0
    after, before = np.full(len(word), len(word)), np.full(len(word), -1)
    after[order[:-1][same]] = order[1:][same]
    before[order[1:][same]] = order[:-1][same]

    parts = []
    for number, place, left, size in _grammar(word, stretch):
        one = np.empty(len(left), np.int64)
        one[number] = place
        join, end = one + left, one + size
        hopeful = np.flatnonzero((size >= LEAST) & ((after[join - 1] < end - 1) | (before[join - 1] >= one)))
        runs = [(x, s - one[x], e - one[x], p) for x in hopeful.tolist()
                for s, e, p in _across(word, after, before, int(one[x]), int(join[x]), int(end[x]))]
        if runs:
            of, low, high, period = np.array(runs).T
            by_symbol = np.argsort(number, kind="stable")
            first = np.searchsorted(number[by_symbol], of)
            times = np.searchsorted(number[by_symbol], of, "right") - first
            which = np.repeat(np.arange(len(of)), times)
            derived = place[by_symbol[np.arange(len(which)) - np.repeat(times.cumsum() - times, times) + first[which]]]
            parts.append(np.stack([derived + low[which], derived + high[which], period[which]]))
    if not parts:
        return (np.zeros(0, np.int64),) * 4
    low, high, period = np.concatenate(parts, 1)
    order = np.lexsort([-high, low, period, stretch[low]])
    low, high, period = low[order], high[order], period[order]
    group = np.cumsum(np.append(True, (np.diff(period) != 0) | (np.diff(stretch[low]) != 0))) - 1
    # inside a group, what overlaps by a period or more is one run
    far = group * len(word)
    reach = np.maximum.accumulate(high + far) - far
    new = np.append(True, (np.diff(group) != 0) | (low[1:] + period[1:] > reach[:-1]))
    start, length = low[new], np.maximum.reduceat(high, np.flatnonzero(new)) - low[new]
    period, rows = period[new], row[at[start]]
    start = at[start] - bounds[rows]
    order = np.lexsort([period, start, rows])
    return rows[order], start[order], length[order], period[order]


def _runs(texts: pa.Array) -> Iterator[list[tuple[int, int, int]]]:
    """Start, length and period of all runs of every text."""
    for _, some in T.slices(texts):
        hashes, bounds, _ = T.located_words(some, T.NOT_SPACE, fold=False)
        rows, *run = find_runs(hashes, bounds)
        cut = np.searchsorted(rows, np.arange(len(some) + 1))
        run = list(zip(*[x.tolist() for x in run]))
        for i in range(len(some)):
            yield run[cut[i]:cut[i + 1]]


def _collapsed(text: str | None, runs: list[tuple[int, int, int]]) -> bytes:
    """A text's words without the repetitions of its runs, joined by spaces."""
    words = (text or "").encode().split()  # at ASCII white space
    if runs:
        drop = np.zeros(len(words), bool)
        for start, length, period in runs:
            drop[start + period:start + length] = True
        words = [words[i] for i in np.flatnonzero(~drop)]
    return b" ".join(words)


def periodic_runs(text: Column | str) -> Column:
    """All runs of a text, by start and period.

    Words are what ASCII white space separates; case counts.  A null or empty
    text has no runs.  Words are compared by 64-bit hashes.
    """

    @F.arrow_udf("array<struct<start: long, length: long, period: long>>")
    def runs(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        fields = ("start", "length", "period")
        for batch in batches:
            yield pa.array([[dict(zip(fields, r)) for r in own] for own in _runs(batch)], pa.list_(pa.struct([(f, pa.int64()) for f in fields])))

    ship_package(SparkSession.active())
    return runs(text)


def collapse_runs(text: Column | str) -> Column:
    """The text's words joined by single spaces, with one period left of each
    run.  A null text becomes empty."""

    @F.arrow_udf("string")
    def collapse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([_collapsed(t.as_py(), own).decode() for t, own in zip(batch, _runs(batch))], pa.string())

    ship_package(SparkSession.active())
    return collapse(text)


def report_runs(docs: DataFrame) -> DataFrame:
    """The longest run of every row of ``docs`` and digests of all its runs.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns doc_id,
    n_runs, start, length, period and exponent_milli of the longest run (of
    equal ones the first, then the one of smaller period; null without runs),
    and SHA-256 digests of all runs (``start,length,period`` lines) and of the
    text that :func:`collapse_runs` gives.  Repeated rows are reported each.
    """

    @F.arrow_udf("n_runs long, start long, length long, period long, exponent_milli long, runs_sha256 string, collapsed_sha256 string")
    def report(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = ("n_runs", "start", "length", "period", "exponent_milli", "runs_sha256", "collapsed_sha256")
        kinds = [pa.int64()] * 5 + [pa.string()] * 2
        for batch in batches:
            out = []
            for text, runs in zip(batch, _runs(batch)):
                start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
                lines = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
                out.append((len(runs), start, length, period, runs and 1000 * length // period or None,
                            hashlib.sha256(lines.encode()).hexdigest(), hashlib.sha256(_collapsed(text.as_py(), runs)).hexdigest()))
            yield pa.StructArray.from_arrays([pa.array(x, k) for x, k in zip(zip(*out), kinds)] if out else [pa.array([], k) for k in kinds], names)

    ship_package(docs.sparkSession)
    return docs.select("doc_id", report("text").alias("r")).select("doc_id", "r.*")
