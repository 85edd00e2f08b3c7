"""Preparing labelled, time-split model inputs from the feature table.

Fitting is split between the cluster and the driver the usual way: every
statistic (medians, means, deviations, category sets, bin counts) is a
distributed aggregate, and only the fitted numbers -- a few per model input
-- reach the driver.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ringledger import spec
from ringledger.functions import clean_text
from ringledger.operators.ordering import dense_positions

SINCE = "2000-01-01"
SWAP_PAIRS = [("fighter_1", "fighter_2"), ("fighter1_stance", "fighter2_stance"),
              ("fighter1_is_debut", "fighter2_is_debut"),
              ("fighter1_features", "fighter2_features")]


def swap_flag(bout_url: Column, seq: Column) -> Column:
    """A fixed hash of the bout key: independent of partitioning, order and run."""
    digest = F.md5(F.concat_ws("|", bout_url, seq.cast("string")))
    return F.substring(digest, 32, 1).isin(*"13579bdf")


def balance_sides(features: DataFrame, since: str = SINCE) -> DataFrame:
    """Swap about half of the bouts dated from ``since`` and derive the label
    (1.0 when side 1 won after the swap, 0.0 when side 2 did)."""
    rows = features.where(F.col("event_date") >= F.to_date(F.lit(since)))
    sw = swap_flag(F.col("bout_url"), F.col("seq"))
    cols = []
    for c in features.columns:
        twin = next((b if a == c else a for a, b in SWAP_PAIRS if c in (a, b)), None)
        if twin is not None:
            cols.append(F.when(sw, F.col(twin)).otherwise(F.col(c)).alias(c))
        elif c == "differentials":
            cols.append(F.when(sw, F.transform("differentials", lambda x: F.lit(0.0) - x))
                        .otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    swapped = rows.select(*cols, sw.alias("swapped"))
    w, f1, f2 = clean_text("winner"), clean_text("fighter_1"), clean_text("fighter_2")
    label = F.when(w == f1, F.lit(1.0)).when(w == f2, F.lit(0.0))
    return swapped.withColumn("label", label).where(F.col("label").isNotNull())


def temporal_split(labelled: DataFrame, train: float = 0.70, val: float = 0.15) -> DataFrame:
    """Row position by (event_date, seq) and the split it falls in."""
    n = labelled.select(F.count(F.lit(1)).cast("double")).scalar()
    cut1 = F.floor(n * F.lit(train))
    cut2 = F.floor(n * F.lit(train + val))
    ranked = dense_positions(labelled, [F.col("event_date"), F.col("seq")], "row_index")
    return ranked.withColumn(
        "split", F.when(F.col("row_index") < cut1, "train").when(F.col("row_index") < cut2, "val")
        .otherwise("test"))


def time_series_folds(train_rows: DataFrame, k: int = 3, test_size: int | None = None) -> DataFrame:
    """Expanding folds: fold i tests a block of ``test_size`` rows ending
    ``(k-i-1) * test_size`` rows before the end and trains on all earlier rows."""
    n = train_rows.select(F.count(F.lit(1))).scalar()
    t = F.floor(n.cast("double") * 0.15) if test_size is None else F.lit(test_size)
    fold = F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("fold")
    rows = train_rows.select("row_index", "seq", "bout_url", fold)
    start = n - (F.lit(k) - F.col("fold")) * t
    end = start + t
    return rows.where(F.col("row_index") < end).select(
        F.col("fold").cast("int").alias("fold"), "row_index", "seq", "bout_url",
        F.when(F.col("row_index") < start, "train").otherwise("test").alias("role"))


def _x(name: str) -> str:
    return f"x__{name}"


def model_columns(df: DataFrame, differential_only: bool = True) -> DataFrame:
    """Add every numeric model input as a named double column ``x__<name>``."""
    base = {"weight_class": F.col("weight_class"), "number_of_rounds": F.col("number_of_rounds")}
    if not differential_only:
        base["fighter1_is_debut"] = F.col("fighter1_is_debut")
        base["fighter2_is_debut"] = F.col("fighter2_is_debut")
        for n in (1, 2):
            for i, f in enumerate(spec.FEATURES):
                base[f"fighter{n}_{f}"] = F.col(f"fighter{n}_features")[i]
    for i, n in enumerate(spec.DIFFERENTIAL_NAMES):
        base[n] = F.col("differentials")[i]
    names = numeric_names(differential_only)
    return df.select("*", *[base[n].cast("double").alias(_x(n)) for n in names])


def numeric_names(differential_only: bool = True) -> list[str]:
    if differential_only:
        return spec.DIFFERENTIAL_NAMES + ["weight_class", "number_of_rounds"]
    return (["weight_class", "number_of_rounds", "fighter1_is_debut", "fighter2_is_debut"]
            + [f"fighter{n}_{f}" for n in (1, 2) for f in spec.FEATURES] + spec.DIFFERENTIAL_NAMES)


def source_columns(differential_only: bool = True) -> list[str]:
    """Columns of labelled bouts that identify them or that model inputs are made of."""
    own = [] if differential_only else ["fighter1_is_debut", "fighter2_is_debut", "fighter1_features", "fighter2_features"]
    return ["seq", "bout_url", "event_date", "swapped", "label", *spec.CATEGORICALS, "weight_class", "number_of_rounds", *own, "differentials"]


def category(c: str) -> Column:
    return F.coalesce(clean_text(c), F.lit("Unknown"))


@dataclass
class Preprocessor:
    """Fitted imputation, one-hot encoding and standardisation.

    ``inputs`` lists the model inputs in order: (source column, category or
    None, median or None, mean, scale).
    """

    inputs: list[tuple[str, str | None, float | None, float, float]] = field(default_factory=list)
    differential_only: bool = True

    @property
    def width(self) -> int:
        return len(self.inputs)

    def feature_columns(self) -> list[Column]:
        out = []
        for src, cat, median, mean, scale in self.inputs:
            if cat is None:
                v = F.coalesce(F.col(_x(src)), F.lit(median))
            else:
                v = (category(src) == F.lit(cat)).cast("double")
            out.append((v - F.lit(mean)) / F.lit(scale))
        return out

    def transform(self, df: DataFrame, out: str = "features") -> DataFrame:
        """Add the model input array ``out`` to rows of the feature table."""
        wide = model_columns(df, self.differential_only)
        return wide.select(*df.columns, F.array(*self.feature_columns()).alias(out))

    def to_json(self) -> str:
        return json.dumps({"differential_only": self.differential_only, "inputs": self.inputs})

    @classmethod
    def from_json(cls, text: str) -> "Preprocessor":
        d = json.loads(text)
        return cls([tuple(x) for x in d["inputs"]], d["differential_only"])

    def rows(self) -> list[tuple]:
        return [(i, src, cat, med, mean, scale) for i, (src, cat, med, mean, scale) in enumerate(self.inputs)]


def exact_medians(df: DataFrame, columns: list[str], accuracy: int = 10000) -> dict[str, float]:
    """Exact medians of numeric columns; columns without values are left out.

    Approximate quantiles with a known rank error give an interval around the
    middle of each column.  Only the values inside it are counted and put in
    order; all others just need to be counted below it.
    """
    near = [0.5 - 3 / accuracy, 0.5 + 3 / accuracy]
    rough = df.agg(*[F.struct(F.count(c).alias("n"), F.percentile_approx(c, near, accuracy).alias("near")).alias(str(i))
                     for i, c in enumerate(columns)]).first()
    ends = {i: (rough[str(i)]["n"], *rough[str(i)]["near"]) for i in range(len(columns)) if rough[str(i)]["n"]}
    if not ends:
        return {}
    below = df.agg(*[F.count(F.when(F.col(columns[i]) < low, 1)).alias(str(i)) for i, (_, low, _) in ends.items()]).first()
    inside = F.array(*[F.struct(F.lit(i).alias("i"), F.when(F.col(columns[i]).between(low, high), F.col(columns[i])).alias("value"))
                       for i, (_, low, high) in ends.items()])
    upto = Window.partitionBy("i").orderBy("value")
    counts = (df.select(F.inline(inside)).where(F.col("value").isNotNull()).groupBy("i", "value").agg(F.count("*").alias("times"))
              .withColumn("last", F.sum("times").over(upto)))
    first = F.element_at(F.array(*[F.lit((ends[i][0] - 1) // 2 - below[str(i)] if i in ends else 0) for i in range(len(columns))]), F.col("i") + 1)
    second = F.element_at(F.array(*[F.lit(ends[i][0] // 2 - below[str(i)] if i in ends else 0) for i in range(len(columns))]), F.col("i") + 1)
    middle = counts.groupBy("i").agg(F.min(F.when(F.col("last") > first, F.col("value"))).alias("a"),
                                     F.min(F.when(F.col("last") > second, F.col("value"))).alias("b"))
    return {columns[r["i"]]: 0.5 * r["a"] + 0.5 * r["b"] for r in middle.collect()}


def fit_preprocessor(train: DataFrame, differential_only: bool = True, exact: bool = True,
                     accuracy: int = 10000) -> Preprocessor:
    """Fit on training rows only.  ``exact`` medians average the two middle
    values; otherwise ``percentile_approx`` keeps memory bounded."""
    nums = numeric_names(differential_only)
    wide = model_columns(train, differential_only)
    stats = wide.agg(*[F.percentile_approx(_x(c), 0.5, accuracy).alias(c) for c in nums if not exact],
                     *[F.collect_set(category(c)).alias(c) for c in spec.CATEGORICALS]).first()
    if exact:
        found = exact_medians(wide, [_x(c) for c in nums], accuracy)
        medians = {c: found[_x(c)] for c in nums if _x(c) in found}
    else:
        medians = {c: stats[c] for c in nums if stats[c] is not None}
    vocab = {c: sorted(stats[c])[1:] for c in spec.CATEGORICALS}
    filled = [F.coalesce(F.col(_x(c)), F.lit(float(m))).alias(c) for c, m in medians.items()]
    inds = [(category(c) == F.lit(v)).cast("double").alias(f"{c}={v}") for c in spec.CATEGORICALS
            for v in vocab[c]]
    imputed = wide.select(*filled, *inds)
    names = list(medians) + [f"{c}={v}" for c in spec.CATEGORICALS for v in vocab[c]]
    moments = imputed.agg(*[F.avg(F.col(f"`{n}`")).alias(f"m{i}") for i, n in enumerate(names)],
                          *[F.stddev_pop(F.col(f"`{n}`")).alias(f"s{i}") for i, n in enumerate(names)]
                          ).first()
    inputs = []
    for i, n in enumerate(names):
        mean = float(moments[f"m{i}"])
        sd = moments[f"s{i}"]
        scale = 1.0 if sd is None or sd == 0 or math.isnan(sd) else float(sd)
        if "=" in n and n.split("=", 1)[0] in spec.CATEGORICALS:
            src, cat = n.split("=", 1)
            inputs.append((src, cat, None, mean, scale))
        else:
            inputs.append((n, None, float(medians[n]), mean, scale))
    return Preprocessor(inputs, differential_only)


def approximate_medians(train: DataFrame, differential_only: bool = True,
                        accuracy: int = 10000) -> DataFrame:
    """Per numeric input: exact non-null count and a median within rank error
    ``1/accuracy`` of the middle rank (bounded memory, one pass)."""
    nums = numeric_names(differential_only)
    wide = model_columns(train, differential_only)
    long = wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("source_column"), F.col(_x(c)).alias("v")) for c in nums
    ])).alias("x")).select("x.*").where(F.col("v").isNotNull())
    return long.groupBy("source_column").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.percentile_approx("v", 0.5, accuracy).alias("approx_median"))


def mutual_information(model_rows: DataFrame, names: list[str], bins: int = 16) -> DataFrame:
    """Mutual information (nats) between each model input, cut into
    quantile bins, and the label.  Binned counts are distributed
    aggregates; the bin edges (``bins`` per input) are broadcast."""
    long = model_rows.select("label", F.posexplode("features").alias("j", "v"))
    probs = [i / bins for i in range(1, bins)]
    edges = long.groupBy("j").agg(F.percentile_approx("v", probs, 1000).alias("edges"))
    binned = long.join(F.broadcast(edges), "j").select(
        "j", "label", F.size(F.filter("edges", lambda e: e < F.col("v"))).alias("b"))
    joint = binned.groupBy("j", "b", "label").agg(F.count(F.lit(1)).alias("n_joint"))
    tot = joint.groupBy("j").agg(F.sum("n_joint").alias("n_total"))
    pb = joint.groupBy("j", "b").agg(F.sum("n_joint").alias("n_bin"))
    py = joint.groupBy("j", "label").agg(F.sum("n_joint").alias("n_label"))
    nj, nt = F.col("n_joint"), F.col("n_total")
    mi = (joint.join(tot, "j").join(pb, ["j", "b"]).join(py, ["j", "label"])
          .select("j", (nj / nt * F.log((nj * nt) / (F.col("n_bin") * F.col("n_label")))).alias("t"))
          .groupBy("j").agg(F.sum("t").alias("mutual_information")))
    spark = model_rows.sparkSession
    name_df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "j int, model_input string")
    return name_df.join(mi, "j", "left").select(
        F.col("j").alias("position"), "model_input",
        F.coalesce(F.col("mutual_information"), F.lit(0.0)).alias("mutual_information"))


def top_k(mi: DataFrame, k: int | None) -> list[int]:
    """Positions of the ``k`` most informative inputs (all when k is None or
    not smaller than the width), in input order."""
    rows = mi.select("position", "mutual_information").collect()
    if k is None or k >= len(rows):
        return sorted(r["position"] for r in rows)
    best = sorted(rows, key=lambda r: (-r["mutual_information"], r["position"]))[:k]
    return sorted(r["position"] for r in best)


def select_inputs(df: DataFrame, positions: list[int], col: str = "features") -> DataFrame:
    return df.withColumn(col, F.array(*[F.col(col)[p] for p in positions]))
