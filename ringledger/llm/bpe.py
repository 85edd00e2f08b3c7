"""Byte-level BPE encoding and decoding with reuse of shared passages.

A rolling hash over the bytes cuts texts where their content says so, hence a
passage that many documents share is cut into the same chunks in each.  The
chunks that save most (copies times length) are encoded once, up to
:data:`SHARED` of them, and every document takes their ids from a table of
bounded size.  The rest of a text is encoded where it stands, in runs as long
as possible.

A chunk's edges may fall inside a token.  So each join is repaired: the text
from the last certain token boundary before it to the first one after it is
encoded anew, and the window grows until both neighbours have a token boundary
at its ends.  Text without such a boundary stays open and is encoded once, up to
the next one.  The ids then equal those of the whole text.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.session import ship_package

CHUNK_BITS = 9  # chunks have about 2 ** 9 bytes
LEAST, MOST = 128, 4096  # bounds of a chunk's bytes
SHARED = 1 << 15  # chunks encoded ahead: at most about 16 MB of text

# How byte-level vocabularies split text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_GEAR = np.random.default_rng(31).integers(0, 1 << 32, 256, dtype=np.uint32)
_INK = np.zeros(256, bool)  # printable ASCII but the space
_INK[0x21:0x7F] = True


def _alphabet() -> dict[str, int]:
    """Characters by which vocabulary files write the 256 bytes: printable
    Latin-1 characters stand for themselves, the others follow from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(hidden)}


class Codec:
    """A byte-level BPE vocabulary file (``tokenizers`` JSON)."""

    def __init__(self, content: str):
        stored = json.loads(content)
        byte = _alphabet()
        special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        ranks = {bytes(byte[c] for c in token): i for token, i in stored["model"]["vocab"].items() if token not in special}
        self._encoding = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        table = [b""] * (max([*ranks.values(), *special.values()]) + 1)
        for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
            table[i] = token
        self.lengths = np.array([len(t) for t in table])
        self._starts = np.concatenate([[0], self.lengths.cumsum()[:-1]])
        self._bytes = np.frombuffer(b"".join(table), np.uint8)

    def plain(self, data: bytes) -> np.ndarray:
        """Ids of UTF-8 text, encoded in one go."""
        return self._encoding.encode_to_numpy(data.decode("utf-8", "replace"), allowed_special="all")

    def decode(self, ids: np.ndarray) -> str:
        """Text of ids; bytes that are not UTF-8 become U+FFFD."""
        lengths = self.lengths[ids]
        ends = lengths.cumsum()
        place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self._starts[ids] - ends + lengths, lengths)
        return self._bytes[place].tobytes().decode("utf-8", "replace")

    def encode(self, data: bytes, shared: dict[bytes, np.ndarray]) -> np.ndarray:
        """Ids of UTF-8 text, those of ``shared`` chunks from there."""
        cuts = chunk_ends(data) if shared else [len(data)]
        pieces: list[tuple[int, int, np.ndarray | None]] = []
        start = 0
        for end in cuts:
            ids = shared.get(data[start:end]) if shared else None
            if ids is None and pieces and pieces[-1][2] is None:
                pieces[-1] = (pieces[-1][0], end, None)
            else:
                pieces.append((start, end, ids))
            start = end
        if len(pieces) <= 1:
            return pieces[0][2] if pieces and pieces[0][2] is not None else self.plain(data)
        at, end, ids = pieces[0]
        done, ids = [], self.plain(data[at:end]) if ids is None else ids
        for start, end, right in pieces[1:]:
            right = self.plain(data[start:end]) if right is None else right
            settled, ids, at = self._repair(data, at, start, end, ids, right)
            done += settled
        return np.concatenate([*done, self.plain(data[at:]) if ids is None else ids])

    def _repair(self, data: bytes, start: int, cut: int, end: int, left: np.ndarray | None, right: np.ndarray) -> tuple[list[np.ndarray], np.ndarray | None, int]:
        """Join the ids of ``data[start:cut]`` and ``data[cut:end]``, where
        ``start`` is a token boundary of the whole text.  Returns the ids that
        are settled, those that a later join may still change and where these
        begin, which again is a boundary of the whole text.  Ids are None for text
        that is still to be encoded."""
        before = _boundaries(data[start:cut]) + start if left is not None else np.zeros(0, np.int64)
        after = _boundaries(data[cut:end]) + cut
        left_ends = start + self.lengths[left].cumsum() if left is not None else before
        right_ends = cut + self.lengths[right].cumsum()
        for k in range(len(after) + 1):
            a = int(before[-1 - k]) if k < len(before) else start
            i = int(np.searchsorted(left_ends, a, "right"))
            settled = [left[:i]] if i else []
            if k == len(after):
                break
            b = int(after[k])
            j = int(np.searchsorted(right_ends, b, "right"))
            if (a == start or left_ends[i - 1] == a) and j and right_ends[j - 1] == b:
                return [*settled, self.plain(data[a:b])], right[j:], b
        if a > start and left_ends[i - 1] != a:
            settled, a = [], start
        return settled, None, a


def _boundaries(data: bytes) -> np.ndarray:
    """Places where a token starts in any context: a space or line end after
    a printable character, a Chinese comma or full stop after a Chinese one.
    Only characters of blocks without white space are taken for printable."""
    own = np.frombuffer(data, np.uint8)
    at = np.flatnonzero((own == 0x20) | (own == 0x0A) | (own == 0xE3) | (own == 0xEF))
    at = at[at > 2]
    last, middle, lead, now = own[at - 1], own[at - 2], own[at - 3], own[at]
    chinese = (last & 0xC0 == 0x80) & (middle & 0xC0 == 0x80) & (lead >= 0xE5) & (lead <= 0xE8)
    other = (last & 0xC0 == 0x80) & ((middle >= 0xC3) & (middle <= 0xDF) | (middle & 0xC0 == 0x80) & ((lead == 0xE0) | (lead >= 0xE4) & (lead <= 0xED)))
    follow = np.append(own, [0, 0])
    stop = (now == 0xE3) & (follow[at + 1] == 0x80) & ((follow[at + 2] == 0x81) | (follow[at + 2] == 0x82)) | (now == 0xEF) & (follow[at + 1] == 0xBC) & (follow[at + 2] == 0x8C)
    return at[np.where(now < 0x80, _INK[last] | other, stop & chinese)]


def chunk_ends(data: bytes) -> list[int]:
    """Where UTF-8 text is cut: after places whose last 32 bytes hash to a
    multiple of ``2 ** CHUNK_BITS``, never inside a character."""
    own = np.frombuffer(data, np.uint8)
    if len(own) <= LEAST:
        return [len(own)] if len(own) else []
    rolled = _GEAR[own]
    for shift in (1, 2, 4, 8, 16):  # doubles the bytes that each hash covers
        older = rolled[:-shift] << np.uint32(shift)
        rolled = rolled.copy()
        rolled[shift:] += older
    fits = (rolled[:-1] >> np.uint32(32 - CHUNK_BITS) == 0) & ((own[1:] & 0xC0) != 0x80)
    ends, last = [], 0
    for place in [*(np.flatnonzero(fits) + 1).tolist(), len(own)]:
        while place - last > MOST:
            last += MOST
            while last > 0 and own[last] & 0xC0 == 0x80:
                last -= 1
            ends.append(last)
        if place - last >= LEAST or place == len(own) and place > last:
            ends.append(place)
            last = place
    return ends


@lru_cache(maxsize=2)
def _codec(content: str) -> Codec:
    return Codec(content)


def read_vocabulary(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """Content of a vocabulary file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def shared_chunks(docs: DataFrame, vocabulary: str, most: int = SHARED) -> dict[bytes, np.ndarray]:
    """Encode, once each, the chunks that save most by being shared.

    All chunks of column ``text`` are counted by hash.  The ``most`` best are
    cut out of one of their documents and encoded on the executors.
    """
    content = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<struct<key: long, start: int, size: int>>")
    def chunks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            out = []
            for text in batch:
                data, start, own = (text.as_py() or "").encode("utf-8", "replace"), 0, []
                for end in chunk_ends(data):
                    key = int.from_bytes(hashlib.blake2b(data[start:end], digest_size=8).digest(), "little", signed=True)
                    own.append({"key": key, "start": start, "size": end - start})
                    start = end
                out.append(own)
            yield pa.array(out, pa.list_(pa.struct([("key", pa.int64()), ("start", pa.int32()), ("size", pa.int32())])))

    @F.arrow_udf("array<struct<text: binary, ids: binary>>")
    def encoded(texts: pa.Array, chunks: pa.Array) -> pa.Array:
        codec, out = _codec(content.value), []
        for text, own in zip(texts, chunks.to_pylist()):
            data = text.as_py().encode("utf-8", "replace")
            cut = [data[c["start"]:c["start"] + c["size"]] for c in own]
            out.append([{"text": c, "ids": codec.plain(c).tobytes()} for c in cut])
        return pa.array(out, pa.list_(pa.struct([("text", pa.binary()), ("ids", pa.binary())])))

    ship_package(docs.sparkSession)
    best = (docs.select("doc_id", F.explode(chunks("text")).alias("c")).groupBy("c.key")
            .agg(F.count("*").alias("n"), F.min(F.struct("doc_id", "c.start", "c.size")).alias("one"))
            .filter("n > 1 and one.doc_id is not null").orderBy(F.desc(F.expr("(n - 1) * one.size")), "key").limit(most).select("one.*")
            .groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("chunks")))
    # at most ``most`` chunks: a bounded broadcast; a text is read once for all its chunks
    rows = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(best), "doc_id").select(F.explode(encoded("text", "chunks")).alias("e")).select("e.*")
    return {bytes(r["text"]): np.frombuffer(r["ids"], np.uint32) for r in rows.toLocalIterator()}


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode column ``text`` of ``docs``; returns doc_id and ids (array of
    int), a row per row.  A null or empty text has no ids.  The text of a
    special token counts as that token."""
    return docs.select("doc_id", _encoder(docs, vocabulary, "array<int>", lambda codec, ids: ids)("text").alias("ids"))


def _encoder(docs: DataFrame, vocabulary: str, returns: str, derive) -> Column:
    context = docs.sparkSession.sparkContext
    content, known = context.broadcast(vocabulary), context.broadcast(shared_chunks(docs, vocabulary))

    @F.arrow_udf(returns)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec, shared = _codec(content.value), known.value
        for batch in batches:
            rows = [derive(codec, codec.encode((t.as_py() or "").encode("utf-8", "replace"), shared)) for t in batch]
            yield pa.array(rows, pa.list_(pa.int32()) if returns.startswith("array") else None)

    return encode


def _digest(codec: Codec, ids: np.ndarray) -> dict[str, object]:
    return {"n_tokens": len(ids), "ids_sha256": hashlib.sha256(ids.astype("<u4").tobytes()).hexdigest(),
            "decoded_sha256": hashlib.sha256(codec.decode(ids).encode()).hexdigest()}


def digest_encodings(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode column ``text`` and decode it again; returns per row doc_id,
    n_tokens and SHA-256 digests of the ids (as little-endian 32-bit integers)
    and of the decoded text."""
    encode = _encoder(docs, vocabulary, "n_tokens long, ids_sha256 string, decoded_sha256 string", _digest)
    return docs.select("doc_id", encode("text").alias("e")).select("doc_id", "e.*")


def encode_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Token counts and digests of all documents of a folder, encoded with the
    50,000-token byte-level vocabulary in ``TOKENIZER_DIR``."""
    return digest_encodings(spark.read.parquet(f"{root}/documents.parquet"), read_vocabulary())
