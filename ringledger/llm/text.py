"""Words and shingles of many texts at once, as numpy arrays.

A batch of texts is handled as one array of UTF-8 bytes.  Every word
separator used here is ASCII, so splitting bytes equals splitting characters.
Words are represented by 64-bit hashes; equal words have equal hashes
wherever they are computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.session import cut_lineage

SLICE_BYTES = 1 << 20  # texts are taken in slices of about this size to bound memory

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
NOT_SPACE = ~WHITE_SPACE

ALPHANUMERIC = np.zeros(256, bool)  # ASCII digits and letters, and every non-ASCII character
ALPHANUMERIC[0x30:0x3A] = ALPHANUMERIC[0x41:0x5B] = ALPHANUMERIC[0x61:0x7B] = ALPHANUMERIC[0x80:] = True

_CODES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_FOLDED = _CODES.copy()
_FOLDED[0x41:0x5B] = _CODES[0x61:0x7B]  # A-Z count as a-z
_BASE = np.uint64(0x9E3779B97F4A7C15)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), _BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string column into runs of rows of about ``most`` bytes (one row
    at least); yields the first row's index and the run, nulls as ``""``."""
    texts = pc.fill_null(pc.cast(texts, pa.large_string()), "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    at = 0
    while at < len(texts):
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + most, "right")) - 1)
        yield at, texts.slice(at, to - at)
        at = to


def as_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a run from :func:`slices` and each row's bounds in them."""
    _, ends, data = texts.buffers()
    ends = np.frombuffer(ends, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[ends[0]:ends[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, ends - ends[0]


def words(texts: pa.Array, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a run, and each row's bounds in them.

    ``inside`` says for each of the 256 byte values whether it is part of a
    word.  A-Z are lower-cased.
    """
    return located_words(texts, inside)[:2]


def located_words(texts: pa.Array, inside: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As :func:`words`, and where each word starts in the run's bytes.
    Without ``fold``, A-Z differ from a-z."""
    data, ends = as_bytes(texts)
    part = inside[data]
    first = part.copy()
    first[1:] &= ~part[:-1]
    rows = ends[:-1][ends[:-1] < ends[1:]]
    first[rows] = part[rows]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64), starts
    place = np.arange(len(data))
    place -= np.maximum.accumulate(np.where(first, place, 0))
    place[~part] = 0
    value = (_FOLDED if fold else _CODES)[data] * powers(int(place.max()) + 1)[place]
    value[~part] = 0
    return mix(np.add.reduceat(value, starts)), np.searchsorted(starts, ends), starts


def shingles(hashes: np.ndarray, bounds: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``k`` words inside a row, in order, and each
    row's bounds in them.  A row of fewer words, but not none, has one
    shingle: all its words."""
    n = len(hashes)
    if not n:
        return hashes, np.zeros(len(bounds), np.int64)
    end = np.repeat(bounds[1:], np.diff(bounds))
    at = np.arange(n)
    total = hashes.copy()
    for j, power in enumerate(powers(min(k, n))[1:], 1):
        part = hashes[j:] * power
        part[at[:n - j] + j >= end[:n - j]] = 0
        total[:n - j] += part
    keep = at + k <= end
    keep[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    return mix(total[keep]), np.concatenate([[0], np.cumsum(keep)])[bounds]


def number_rows(df: DataFrame) -> DataFrame:
    """Every row of ``df`` as struct ``kept`` beside a number of its own, ``row``.
    Stored, so that every later use sees the same numbers."""
    return cut_lineage(df.select(F.struct(*df.columns).alias("kept"), F.monotonically_increasing_id().alias("row")))
