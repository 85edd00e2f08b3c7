"""A hashed maximum-entropy language model for scoring texts.

The probability of a word factors into that of its class, given the words
before it, and that of the word within its class.

* Words are classed by the company they keep: the :data:`CLASSED` most frequent
  are clustered by the frequent words next to them; all others, unknown words
  included, share one class.
* Class weights are a softmax over hashed features of the history: the
  previous word, the one before it (a skip feature) and both together.  They are
  trained by full gradient steps.  Every training word counts: the words are
  summed up once into counts of history and class, and each step runs over
  these counts on the executors.
* Within a class a word's probability follows from the previous word, whichever
  the two are: it lies between the word's share of what came after that word in
  training and its smoothed share of the class, nearer to the latter the more
  different words came there (Witten-Bell).

Counts of words and of pairs are exact.  The most frequent are looked up in tables
of fixed size, all others joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringledger.llm import text as T
from ringledger.session import cut_lineage, ship_package, stored_table

SMOOTHING = 0.1  # added to every word's count
FREQUENT = 1 << 17  # words whose counts every task holds; others are joined
FREQUENT_PAIRS = 1 << 19  # pairs whose weights every task holds; others are joined
CLASSED = 4095  # words with a class of their own kind
ANCHORS = 64  # frequent words by whose nearness words are classed
CLASSES = 64
RECENT = 1024  # buckets for the previous word
PAIRS = 1 << 14  # buckets for the two previous words together
STEPS = 15
PULL = 4.0  # of each weight towards where it started, in words: histories seen less often count for little

END = np.uint64(0x5BD1E995A5A5A5A5)  # stands for the end of a text


def tokens(run: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of a run of texts, each text closed by :data:`END`, and the
    texts' bounds in them."""
    words, bounds = T.words(run, T.NOT_SPACE)
    return np.insert(words, bounds[1:], END), bounds + np.arange(len(bounds))


class Table:
    """Values of a bounded set of words, by binary search."""

    def __init__(self, words: np.ndarray, values: np.ndarray):
        order = np.argsort(words)
        self.words, self.values = words[order], values[order]

    def find(self, words: np.ndarray, otherwise: int) -> np.ndarray:
        if not len(self.words):
            return np.full(len(words), otherwise, self.values.dtype)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, self.values[at], otherwise)


@dataclass(frozen=True)
class Counts:
    """Exact word counts of the training texts."""

    table: DataFrame  # word, n
    total: int
    distinct: int
    frequent: tuple[np.ndarray, np.ndarray]  # words and counts, most frequent first

    @property
    def mass(self) -> float:
        """Smoothed number of words, one unknown word included."""
        return self.total + SMOOTHING * (self.distinct + 1)


@dataclass(frozen=True)
class Model:
    ranks: Table  # class words: rank from 1
    classes: np.ndarray  # class by rank; rank 0: all other words
    share: np.ndarray  # log10 of each class's smoothed share of all words
    weights: np.ndarray  # feature by class
    pairs: DataFrame | None  # key, n, weight: see _pair_weights
    frequent_pairs: Table  # weights by key


def _each(docs: DataFrame, handle, schema: str) -> DataFrame:
    """``handle(run of texts) -> list of columns``, for every run of column
    ``text``."""
    names = [f.split()[0] for f in schema.split(", ")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, run in T.slices(batch["text"], 16 * T.SLICE_BYTES):
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in handle(run)], names)

    ship_package(docs.sparkSession)
    return docs.select("text").mapInArrow(work, schema)


def _in_slices(run: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for _, part in T.slices(run):
        yield tokens(part)


def _most_frequent(table: DataFrame, room: int) -> pa.Table:
    """Rows with the greatest ``n``: whole classes of frequency, as long as they fit."""
    size = F.floor(F.log2("n") * 8)
    least = 1 << 20
    for row in sorted(table.groupBy(size.alias("size")).count().collect(), reverse=True):
        room -= row["count"]
        if room < 0:
            break
        least = row["size"]
    return table.filter(size >= least).toArrow()


def count_words(docs: DataFrame) -> Counts:
    """Count all words of column ``text``."""

    def count(run: pa.Array) -> list[np.ndarray]:
        words, n = np.unique(np.concatenate([w for w, _ in _in_slices(run)]), return_counts=True)
        return [words.view(np.int64), n]

    table = cut_lineage(_each(docs, count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")))
    total, distinct = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    top = _most_frequent(table, FREQUENT)
    words, n = top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()
    order = np.lexsort((words, -n))
    return Counts(table, total, distinct, (words[order], n[order]))


def _sum_cells(docs: DataFrame, cells) -> tuple[np.ndarray, np.ndarray]:
    """Sum the counts of ``cells(run)``, numbers of a bounded range, over all texts."""

    def count(run: pa.Array) -> list[np.ndarray]:
        return list(np.unique(np.concatenate([cells(w) for w, _ in _in_slices(run)]), return_counts=True))

    got = _each(docs, count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    return got["cell"].to_numpy(), got["n"].to_numpy()


def _cluster(near: np.ndarray, weight: np.ndarray, k: int) -> np.ndarray:
    """Cluster rows by k-means on the square roots of their shares; the
    heaviest rows are the first centres."""
    x = np.sqrt(near / np.maximum(near.sum(1, keepdims=True), 1))
    centres = x[:k].copy()
    for _ in range(20):
        own = (x @ centres.T * 2 - (centres ** 2).sum(1)).argmax(1)
        for c in range(len(centres)):
            if (own == c).any():
                centres[c] = np.average(x[own == c], axis=0, weights=weight[own == c])
    return own


def _history(ranks: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """History before each word as one number: bucket of the previous word
    (the most frequent have their own, others share their class's) and class
    of the one before.  Before a text there are only ends, whatever text it follows."""
    end = ranks[-1]  # every run of texts closes with an end
    one, two = np.concatenate([[end], ranks[:-1]]), np.concatenate([[end, end], ranks[:-2]])[:len(ranks)]
    two = np.where(one == end, end, two)
    bucket = np.where((one > 0) & (one <= RECENT - CLASSES), one - 1, RECENT - CLASSES + classes[one])
    return bucket * CLASSES + classes[two]


def _features(history: np.ndarray) -> np.ndarray:
    """Rows of the weights that a history switches on."""
    one, two = history // CLASSES, history % CLASSES
    both = (T.mix(history.astype(np.uint64)) % np.uint64(PAIRS)).astype(np.int64)
    return np.stack([np.zeros_like(one), 1 + one, 1 + RECENT + two, 1 + RECENT + CLASSES + both])


def _log_softmax(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    z = weights[features].sum(0)
    z -= z.max(1, keepdims=True)
    return z - np.log(np.exp(z).sum(1, keepdims=True))


def fit(docs: DataFrame, counts: Counts) -> Model:
    """Class the frequent words and train the class weights on column ``text``."""
    words, n = (x[:CLASSED] for x in counts.frequent)
    ranks = Table(words, np.arange(1, len(words) + 1))

    def neighbours(w: np.ndarray) -> np.ndarray:
        r = ranks.find(w, 0)
        after, before = r[1:], r[:-1]
        left, right = (after > 0) & (before > 0) & (before <= ANCHORS), (before > 0) & (after > 0) & (after <= ANCHORS)
        return np.concatenate([after[left] * 2 * ANCHORS + before[left] - 1, before[right] * 2 * ANCHORS + ANCHORS + after[right] - 1])

    near = np.zeros((len(words) + 1) * 2 * ANCHORS)
    cell, times = _sum_cells(docs, neighbours)
    near[cell] = times
    classes = np.zeros(len(words) + 1, np.int64)
    if len(words):
        classes[1:] = 1 + _cluster(near.reshape(-1, 2 * ANCHORS)[1:], n, CLASSES - 1)
    mass = np.bincount(classes[1:], n + SMOOTHING, CLASSES).astype(float)  # of no words, the counts are whole numbers
    mass[0] = counts.mass - mass.sum()
    share = np.log10(np.maximum(mass, 1e-300) / counts.mass)

    def seen(run: pa.Array) -> list[np.ndarray]:
        found = []
        for w, _ in _in_slices(run):
            r = ranks.find(w, 0)
            found.append(_history(r, classes) * CLASSES + classes[r])
        return list(np.unique(np.concatenate(found), return_counts=True))

    # one row per history, with its counts by class: bounded by the number of histories
    pairs = _each(docs, seen, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    histories = cut_lineage(pairs.groupBy(F.expr(f"cell div {CLASSES}").alias("history"))
                            .agg(F.collect_list(F.struct((F.col("cell") % CLASSES).alias("class"), "n")).alias("seen")))
    pairs = _pair_weights(docs, counts, ranks, classes, mass)
    top = _most_frequent(pairs, FREQUENT_PAIRS)
    return Model(ranks, classes, share, _train(histories, share), pairs,
                 Table(top["key"].to_numpy().view(np.uint64), top["weight"].to_numpy()))


def _numbers(words: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Words as numbers: the rank of the most frequent, which takes less room, and the hash of others."""
    return np.where(ranks > 0, ranks.astype(np.uint64), words)


def _pair_keys(words: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each word and of its class (``own``), both with the word before it.
    Words are given by :func:`_numbers` and follow an end, as every text does."""
    before = np.concatenate([words[-1:], words[:-1]])  # every run of texts closes with an end
    before = before << np.uint64(29) | before >> np.uint64(35)
    return before ^ words, before ^ (own + FREQUENT + 1).astype(np.uint64)


def _pair_weights(docs: DataFrame, counts: Counts, ranks: Table, classes: np.ndarray, mass: np.ndarray) -> DataFrame:
    """What the previous word changes in a word's log10 probability within its class:
    the sum of the weights of both :func:`_pair_keys`, where one without a row is 0.

    After a word that n words of a class followed, d of them different, a word that
    came k times has the probability (k + d * share) / (n + d).
    """
    words, n = counts.frequent
    held = docs.sparkSession.sparkContext.broadcast((Table(words, np.arange(1, len(words) + 1)), np.concatenate([[0], n])))

    def count(run: pa.Array) -> list[np.ndarray]:
        frequent, times = held.value
        found = []
        for w, _ in _in_slices(run):
            rank = frequent.find(w, 0)
            own, number = classes[ranks.find(w, 0)], _numbers(w, rank)
            keys, contexts = _pair_keys(number, own)
            keys, at, n = np.unique(keys, return_index=True, return_counts=True)
            found.append((keys, contexts[at], w[at], own[at], times[rank[at]], n))
        keys, contexts, words, own, known, n = (np.concatenate(c) for c in zip(*found))
        keys, at, which = np.unique(keys, return_index=True, return_inverse=True)
        words = np.where(known[at] > 0, np.uint64(0), words[at])  # only others are looked up
        return [keys.view(np.int64), contexts[at].view(np.int64), words.view(np.int64), own[at], known[at], np.bincount(which, n).astype(np.int64)]

    # shuffled once, by context: a pair has only one
    found = _each(docs, count, "key long, context long, word long, class long, times long, n long").repartition("context")
    pairs = found.groupBy("context", "key").agg(*[F.first(c).alias(c) for c in ("word", "class", "times")], F.sum("n").alias("n"))
    context = Window.partitionBy("context")
    pairs = stored_table(pairs.withColumns({"after": F.sum("n").over(context), "different": F.count("*").over(context), "first": F.min("key").over(context) == F.col("key")}))
    share = (F.col("times") + SMOOTHING) / F.get(F.array(*[F.lit(float(m)) for m in mass]), F.col("class"))
    rare = pairs.filter("times = 0").drop("times").join(counts.table.withColumnRenamed("n", "times"), "word")
    weighed = pairs.filter("times > 0").unionByName(rare).select("key", "n", F.log10(1 + F.col("n") / (F.col("different") * share)).cast("float").alias("weight"))
    return stored_table(weighed.unionByName(pairs.filter("first").select(
        F.col("context").alias("key"), F.col("after").alias("n"), (-F.log10(1 + F.col("after") / F.col("different"))).cast("float").alias("weight"))))


def _train(histories: DataFrame, share: np.ndarray) -> np.ndarray:
    """Gradient ascent on the likelihood of the counted classes.  Each step
    sums the partitions' gradients; its length per weight follows from how
    often the feature occurs."""
    context = histories.sparkSession.sparkContext
    shape = (1 + RECENT + CLASSES + PAIRS, CLASSES)
    start = np.zeros(shape, np.float32)
    start[0] = np.where(share > -100, share * np.log(10), -30)  # the classes' shares
    histories = histories.coalesce(4)  # at most RECENT * CLASSES rows, whatever the corpus
    weights, speed = start, np.zeros(shape, np.float32)
    for _ in range(STEPS):
        now = context.broadcast(weights)

        def gradient(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((2, *shape), np.float32)
            for batch in batches:
                seen = batch["seen"]
                features = _features(batch["history"].to_numpy())
                counted = np.zeros((len(batch), CLASSES))
                row = np.repeat(np.arange(len(batch)), np.diff(seen.offsets.to_numpy()))
                counted[row, seen.flatten().field("class").to_numpy()] = seen.flatten().field("n").to_numpy()
                expected = np.exp(_log_softmax(now.value, features)) * counted.sum(1, keepdims=True)
                for f in features:
                    order = np.argsort(f, kind="stable")
                    first = np.flatnonzero(np.diff(f[order], prepend=-1))
                    for part, values in zip(total, (counted - expected, expected)):
                        part[f[order][first]] += np.add.reduceat(values[order], first)
            rows = np.flatnonzero(total[1].any(1))
            yield pa.RecordBatch.from_arrays([pa.array(rows), *[pa.array([r.tobytes() for r in t[rows]], pa.binary()) for t in total]], ["feature", "slope", "expected"])

        slope, expected = np.zeros(shape), np.zeros(shape)
        for part in histories.mapInArrow(gradient, "feature long, slope binary, expected binary").toArrow().to_batches():
            for total, column in ((slope, "slope"), (expected, "expected")):
                for feature, values in zip(part["feature"].to_pylist(), part[column].to_pylist()):
                    total[feature] += np.frombuffer(values, np.float32)
        now.unpersist()
        step = (slope - PULL * (weights - start)) / (expected + PULL)
        speed = 0.6 * speed + np.clip(step, -1, 1) / 2
        weights = (weights + speed).astype(np.float32)
    return weights


_SCANNED = "n_tokens long, n_known long, base double, gain double, rare array<struct<word: long, times: int>>, pairs array<long>"


def score(docs: DataFrame, counts: Counts, model: Model) -> DataFrame:
    """Score column ``text`` of ``docs``.

    Returns the other columns with n_tokens (words and one end), n_known (of
    these, how many occur in the training texts), base_score (log10 probability
    of the words by their smoothed counts alone) and score (log10 probability by
    the model).  A null or empty text is one end.  Input columns of these names are
    left out; an empty table gives no rows.
    """
    context = docs.sparkSession.sparkContext
    words, n = counts.frequent
    held = context.broadcast((Table(words, np.arange(1, len(words) + 1)), np.concatenate([[0], n]), replace(model, pairs=None), counts.mass))

    @F.arrow_udf(_SCANNED)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        frequent, times_of, model, mass = held.value
        for batch in batches:
            parts = []
            for _, run in T.slices(batch):
                words, bounds = tokens(run)
                rank = frequent.find(words, 0)
                n = times_of[rank]
                ranks = model.ranks.find(words, 0)
                own = model.classes[ranks]
                histories, which = np.unique(_history(ranks, model.classes), return_inverse=True)
                gain = (_log_softmax(model.weights, _features(histories)) / np.log(10))[which, own] - model.share[own]
                base = np.where(n > 0, np.log10((n + SMOOTHING) / mass), 0)
                keys = np.stack(_pair_keys(_numbers(words, rank), own), 1).ravel()
                weights = model.frequent_pairs.find(keys, np.nan)
                joined = np.isnan(weights)
                gain = gain + np.where(joined, 0, weights).reshape(-1, 2).sum(1)
                pairs = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(joined)])[2 * bounds], pa.int32()), pa.array(keys[joined].view(np.int64)))
                row = np.repeat(np.arange(len(run)), np.diff(bounds))
                rare = np.flatnonzero(n == 0)
                order = rare[np.lexsort((words[rare], row[rare]))]
                first = np.ones(len(order), bool)
                first[1:] = (words[order][1:] != words[order][:-1]) | (row[order][1:] != row[order][:-1])
                at = np.flatnonzero(first)
                times = np.diff(np.append(at, len(order)))
                entries = pa.StructArray.from_arrays([pa.array(words[order][at].view(np.int64)), pa.array(times, pa.int32())], ["word", "times"])
                offsets = pa.array(np.searchsorted(row[order][at], np.arange(len(run) + 1)), pa.int32())
                add = lambda x: np.add.reduceat(x, bounds[:-1])
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(np.diff(bounds)), pa.array(add((n > 0).astype(np.int64))), pa.array(add(base)), pa.array(add(gain.astype(float))), pa.ListArray.from_arrays(offsets, entries), pairs],
                    ["n_tokens", "n_known", "base", "gain", "rare", "pairs"]))
            yield pa.concat_arrays(parts)

    ship_package(docs.sparkSession)
    own = [c for c in docs.columns if c not in ("text", "n_tokens", "n_known", "base_score", "score")]
    scanned = cut_lineage(docs.select(F.struct(*own).alias("kept"), scan("text").alias("s")).select("kept", "s.*")).withColumn("_row", F.monotonically_increasing_id())
    rare = scanned.select("_row", F.inline("rare")).join(counts.table, "word", "left").select(
        "_row", F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0).alias("known"),
        (F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + SMOOTHING) / counts.mass)).alias("more"), F.lit(0.0).alias("order"))
    pairs = scanned.select("_row", F.explode("pairs").alias("key")).join(model.pairs, "key").select(
        "_row", F.lit(0).alias("known"), F.lit(0.0).alias("more"), F.col("weight").alias("order"))
    per_row = rare.unionByName(pairs).groupBy("_row").agg(*[F.sum(c).alias(c) for c in ("known", "more", "order")])
    base = F.col("base") + F.coalesce("more", F.lit(0.0))
    return (scanned.drop("rare", "pairs").join(per_row, "_row", "left")
            .select("kept.*", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"), base.alias("base_score"),
                    (base + F.col("gain") + F.coalesce("order", F.lit(0.0))).alias("score")))


def score_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Log probabilities of all documents of a folder.

    The model learns from nine tenths of the documents; the held-out tenth
    (ids whose checksum is a multiple of 10) shows how it does on unseen text.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 == 0, F.lit(False))
    training = docs.filter(~held_out)
    counts = count_words(training)
    scored = score(docs.select("doc_id", held_out.alias("held_out"), "text"), counts, fit(training, counts))
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(counts.total).cast("long").alias("train_tokens"), "base_score", "score")
