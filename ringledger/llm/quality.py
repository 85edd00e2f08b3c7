"""Quality scores from compression with two dictionaries.

One zstandard dictionary is built from texts labelled good and one from texts
labelled bad.  A text is cut into pieces and every piece compressed with
both: the closer it is to what a dictionary was built from, the smaller it
gets.  The normalised size difference, over the whole text and over its worst
quarter, and the plain ratio (repetitive text shrinks under any dictionary)
are calibrated into a probability on labelled texts that took no part in the
dictionaries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.session import ship_package

PIECE = 1024  # bytes compressed at a time; longer pieces would drown the dictionary
DICTIONARY_BYTES = 1 << 16
SAMPLE_ROWS = 3000  # labelled texts taken per class; half build dictionaries, half calibrate
SAMPLE_CHARS = 20_000  # of a longer text that sample has a piece (every text is scored whole)


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries (empty: every text scores ``prior``) and calibration."""

    good: bytes
    bad: bytes
    centre: tuple[float, ...]
    scale: tuple[float, ...]
    weights: tuple[float, ...]
    prior: float


def _pieces(text: str) -> list[bytes]:
    data = text.encode("utf-8", "replace")
    return [data[i:i + PIECE] for i in range(0, max(len(data), 1), PIECE)]


def _dictionary(texts: list[str]) -> bytes:
    pieces = [p for t in texts for p in _pieces(t)]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, k=64, d=8).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: use it as it is
        return (b"\n".join(pieces)[-DICTIONARY_BYTES:]).rjust(8)


class _Sizes:
    """Compresses texts with both dictionaries and derives the features."""

    def __init__(self, good: bytes, bad: bytes):
        self.by = []
        for d in (good, bad):
            own = zstandard.ZstdCompressionDict(d)
            own.precompute_compress(level=3)
            self.by.append(zstandard.ZstdCompressor(dict_data=own, write_content_size=False))

    def features(self, text: str) -> list[float]:
        pieces = _pieces(text)
        good, bad = (np.array([len(c.compress(p)) for p in pieces], float) for c in self.by)
        each = np.sort((bad - good) / (bad + good))
        total = (bad.sum() - good.sum()) / (bad.sum() + good.sum())
        worst = each[:max(1, len(each) // 4)].mean()
        size = sum(map(len, pieces))
        ratio = np.minimum(good, bad).sum() / (size + len(pieces))
        return [total, worst, ratio, total ** 2, worst ** 2, ratio ** 2, 1 / np.sqrt(min(size, SAMPLE_CHARS) + 1)]  # lengths beyond those learnt from count alike


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """L2-regularised logistic regression by damped Newton steps."""
    centre, scale = x.mean(0), x.std(0) + 1e-6
    a = np.c_[(x - centre) / scale, np.ones(len(x))]
    ridge = np.full(a.shape[1], 0.1)

    def loss(w: np.ndarray) -> float:
        z = a @ w
        return float(np.logaddexp(0, z).sum() - y @ z + (ridge * w * w).sum() / 2)

    w = np.zeros(a.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -500, 500)))
        step = np.linalg.solve((a * (p * (1 - p))[:, None]).T @ a + np.diag(ridge), a.T @ (y - p) - ridge * w)
        while loss(w + step) > loss(w) and np.abs(step).max() > 1e-9:
            step /= 2
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    return centre, scale, w


def fit_texts(good: list[str], bad: list[str]) -> QualityModel:
    """Fit on two lists of texts.  With fewer than two texts of either class
    there is nothing to compare: every text then scores the smoothed share of
    good texts."""
    prior = (len(good) + 1) / (len(good) + len(bad) + 2)
    if min(len(good), len(bad)) < 2:
        return QualityModel(b"", b"", (), (), (), prior)
    own = [_dictionary(x[::2]) for x in (good, bad)]
    sizes = _Sizes(*own)
    held = good[1::2] + bad[1::2]
    x = np.array([sizes.features(t) for t in held])
    y = np.repeat([1.0, 0.0], [len(good[1::2]), len(bad[1::2])])
    centre, scale, weights = _calibrate(x, y)
    return QualityModel(*own, tuple(centre), tuple(scale), tuple(weights), prior)


def fit(docs: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fit on a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad; other values
    are ignored).  At most ``rows`` documents of each class are used, the
    first in the order of a hash of ``doc_id``, so the sample is the same in
    every run and its size does not depend on the input.  Of a text above
    :data:`SAMPLE_CHARS` a piece of this length is taken, from a place that the hash
    decides.
    """
    known = labels.filter("doc_id is not null").select("doc_id", F.col("quality").cast("int").alias("_quality"), F.xxhash64("doc_id").alias("_order"))
    picked = None
    for value in (1, 0):
        own = known.filter(F.col("_quality") == value).orderBy("_order", "doc_id").limit(rows)
        picked = own if picked is None else picked.unionByName(own)
    # at most 2 * rows ids: a bounded broadcast
    start = 1 + F.pmod("_order", F.greatest(F.length("text") - SAMPLE_CHARS + 1, F.lit(1)))
    piece = F.substring("text", start.cast("int"), F.lit(SAMPLE_CHARS)).alias("text")
    texts = docs.select("doc_id", "text").filter("text is not null").join(F.broadcast(picked), "doc_id").select("_quality", "_order", piece).collect()
    texts.sort(key=lambda r: (r["_order"], r["text"]))
    return fit_texts([r["text"] for r in texts if r["_quality"] == 1], [r["text"] for r in texts if r["_quality"] == 0])


def quality_score(text: Column | str, model: QualityModel) -> Column:
    """Probability between 0 and 1 that a text is good.  A null text counts
    as empty; an empty text gets the score of empty texts, never null."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        sizes = _Sizes(model.good, model.bad) if model.weights else None
        centre, scale, weights = map(np.array, (model.centre, model.scale, model.weights))
        for batch in batches:
            if sizes is None:
                yield pa.array(np.full(len(batch), model.prior))
                continue
            out = np.empty(len(batch))
            for i, value in enumerate(batch):
                z = (np.array(sizes.features(value.as_py() or "")) - centre) / scale @ weights[:-1] + weights[-1]
                out[i] = 1 / (1 + np.exp(-np.clip(z, -500, 500)))
            yield pa.array(out)

    ship_package(SparkSession.active())
    return score(text)


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """The documents, with all their columns, that score ``threshold`` or more."""
    return docs.filter(quality_score("text", model) >= threshold)


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Score every document of a folder for quality.

    The model learns only from labelled documents outside the held-out third
    (documents whose id has a checksum of remainder 1 by 3), so the scores of
    that third show how it does on unseen text.  One row per document:
    doc_id, held_out, score, predicted.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    labels = spark.read.parquet(f"{root}/labels.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit(docs, labels.filter(~held_out))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), quality_score("text", model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
