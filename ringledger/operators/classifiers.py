"""Classifier families behind one interface.

Every family takes rows with a ``features`` array and a ``label`` and
returns a model that adds ``prob_side1`` (probability that side 1 wins).
Fitting runs on Spark: MLlib estimators where MLlib has the algorithm, and
compositions of MLlib stages and column expressions where it does not:

* ``adaboost`` -- SAMME boosting (Zhu et al. 2009): inputs are binned once, and
  each stage finds its depth-1 tree from one weighted histogram of the bins; the
  ensemble is stored as split rules and scored as a column expression.
* ``kernel`` -- *substitute* for an exact radial-basis SVM: random Fourier
  features (Rahimi and Recht 2007) computed in an Arrow-batched pandas UDF,
  a linear SVM, and Platt scaling of its margin (Platt 1999).
* ``unbagged_forest`` -- *substitute* for extremely randomised trees: a
  forest without bootstrap resampling; features are random per split,
  thresholds are not.
* ``mlp`` -- MLlib's perceptron (sigmoid hidden units, no weight penalty).
* ``regularized_boosting`` -- needs the optional ``xgboost`` package and is
  reported as skipped without it.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkContext
from pyspark.ml.classification import (
    GBTClassificationModel, GBTClassifier, LinearSVC, LogisticRegression,
    MultilayerPerceptronClassifier, RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringledger.session import cut_lineage, ship_package

SEED = 42
STUMP_BINS = 32  # bins per input among which boosted stumps choose their thresholds

FAMILIES = ["logistic", "random_forest", "unbagged_forest", "gradient_boosting",
            "regularized_boosting", "adaboost", "kernel", "mlp"]
QUICK_FAMILIES = ["logistic", "random_forest"]


def _grid(**axes) -> list[dict]:
    keys = list(axes)
    return [dict(zip(keys, values)) for values in product(*[axes[k] for k in keys])]


GRIDS: dict[str, list[dict]] = {
    "logistic": _grid(C=[0.01, 0.1, 1.0, 10.0], balanced=[False, True]),
    "random_forest": _grid(trees=[100, 200, 300], depth=[4, 6, 8, 10], leaf=[2, 4, 8]),
    "unbagged_forest": _grid(trees=[100, 200], depth=[4, 6, 8], leaf=[2, 4]),
    "gradient_boosting": _grid(stages=[200, 300], depth=[4, 5, 6], rate=[0.05, 0.1]),
    "regularized_boosting": _grid(stages=[200, 300], depth=[4, 5, 6], rate=[0.05, 0.1]),
    "adaboost": _grid(stages=[50, 100, 200], rate=[0.5, 1.0]),
    "kernel": _grid(C=[0.1, 1.0, 10.0], gamma=["scale", "auto"], balanced=[False, True]),
    "mlp": _grid(hidden=[[64], [128], [64, 32]]),
}
QUICK_GRIDS: dict[str, list[dict]] = {
    "logistic": _grid(C=[0.1, 1.0], balanced=[False]),
    "random_forest": [{"trees": 100, "depth": 6, "leaf": 4}],
}
DEFAULTS: dict[str, dict] = {
    "logistic": {"C": 1.0, "balanced": False},
    "random_forest": {"trees": 100, "depth": 6, "leaf": 4},
    "unbagged_forest": {"trees": 100, "depth": 6, "leaf": 2},
    "gradient_boosting": {"stages": 200, "depth": 4, "rate": 0.1},
    "regularized_boosting": {"stages": 200, "depth": 4, "rate": 0.1},
    "adaboost": {"stages": 50, "rate": 1.0},
    "kernel": {"C": 1.0, "gamma": "scale", "balanced": False},
    "mlp": {"hidden": [64]},
}


class FamilyUnavailable(RuntimeError):
    """The family needs an optional package that is not installed."""


def _vec(df: DataFrame) -> DataFrame:
    return df.withColumn("_vec", array_to_vector("features"))


def _balanced_weights(train: DataFrame) -> Column:
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    w = {k: n / (2.0 * v) for k, v in counts.items()}
    return F.when(F.col("label") == 1.0, F.lit(w.get(1.0, 1.0))).otherwise(F.lit(w.get(0.0, 1.0)))


class Model:
    family: str
    params: dict

    def probability(self, df: DataFrame) -> DataFrame:
        raise NotImplementedError

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``prob_side1`` and ``prediction`` (1.0 when the probability is at least 0.5)."""
        out = self.probability(df)
        return out.withColumn("prediction", (F.col("prob_side1") >= 0.5).cast("double"))

    def meta(self) -> dict:
        return {"family": self.family, "params": self.params}


class MLlibModel(Model):
    """A fitted MLlib classification model with a probability column."""

    def __init__(self, family: str, params: dict, model):
        self.family, self.params, self.model = family, params, model

    def probability(self, df: DataFrame) -> DataFrame:
        out = self.model.transform(_vec(df))
        return out.withColumn("prob_side1", vector_to_array(F.col("probability"))[1]).drop(
            "_vec", "rawPrediction", "probability", "prediction")

    def first_stages(self, params: dict) -> "MLlibModel":
        """The boosted trees of the first ``params["stages"]`` stages as a model."""
        fitted, n = self.model._java_obj, params["stages"]
        jvm = SparkContext._active_spark_context._jvm
        trees, weights = (part[:min(n, len(part))] for part in (fitted.trees(), fitted.treeWeights()))
        part = jvm.org.apache.spark.ml.classification.GBTClassificationModel(f"{self.model.uid}-{n}", trees, weights, self.model.numFeatures, 2)
        return MLlibModel(self.family, params, GBTClassificationModel(part).setFeaturesCol("_vec"))

    def save(self, path: str) -> None:
        self.model.write().overwrite().save(f"{path}/mllib")

    @classmethod
    def load(cls, family: str, params: dict, path: str) -> "MLlibModel":
        from pyspark.ml.classification import (
            LogisticRegressionModel, MultilayerPerceptronClassificationModel, RandomForestClassificationModel,
        )
        loader = {"logistic": LogisticRegressionModel, "random_forest": RandomForestClassificationModel,
                  "unbagged_forest": RandomForestClassificationModel,
                  "gradient_boosting": GBTClassificationModel,
                  "mlp": MultilayerPerceptronClassificationModel}[family]
        return cls(family, params, loader.load(f"{path}/mllib"))


def _fit_mllib(family: str, p: dict, train: DataFrame, max_iter: int = 100) -> MLlibModel:
    data = _vec(train)
    n = train.count()
    if family == "logistic":
        est = LogisticRegression(featuresCol="_vec", labelCol="label", regParam=1.0 / (p["C"] * n),
                                 elasticNetParam=0.0, standardization=False, maxIter=max_iter,
                                 family="binomial")
        if p.get("balanced"):
            data = data.withColumn("_w", _balanced_weights(train))
            est.setWeightCol("_w")
    elif family in ("random_forest", "unbagged_forest"):
        est = RandomForestClassifier(featuresCol="_vec", labelCol="label", numTrees=p["trees"],
                                     maxDepth=p["depth"], minInstancesPerNode=p["leaf"], seed=SEED,
                                     featureSubsetStrategy="sqrt",
                                     bootstrap=(family == "random_forest"))
    elif family == "gradient_boosting":
        est = GBTClassifier(featuresCol="_vec", labelCol="label", maxIter=p["stages"], maxDepth=p["depth"],
                            stepSize=p["rate"], seed=SEED)
    elif family == "mlp":
        width = len(train.select("features").first()[0])
        est = MultilayerPerceptronClassifier(featuresCol="_vec", labelCol="label",
                                             layers=[width, *p["hidden"], 2], seed=SEED, maxIter=200)
    else:
        raise ValueError(family)
    return MLlibModel(family, p, est.fit(data))


class StumpEnsemble(Model):
    """SAMME-boosted one-split trees stored as (feature, threshold, left, right, weight)."""

    def __init__(self, params: dict, stumps: list[tuple[int, float, float, float, float]]):
        self.family, self.params, self.stumps = "adaboost", params, stumps

    def _vote(self) -> Column:
        total = F.lit(0.0)
        for j, thr, left, right, alpha in self.stumps:
            pred = F.lit(left) if j < 0 else F.when(F.col("features")[j] <= thr, F.lit(left)).otherwise(F.lit(right))
            total = total + F.lit(alpha) * (F.lit(2.0) * pred - F.lit(1.0))
        return total

    def probability(self, df: DataFrame) -> DataFrame:
        norm = sum(s[4] for s in self.stumps) or 1.0
        return df.withColumn("prob_side1", F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(-2.0 / norm) * self._vote())))

    def first_stages(self, params: dict) -> "StumpEnsemble":
        return StumpEnsemble(params, self.stumps[:params["stages"]])

    def meta(self) -> dict:
        return {**super().meta(), "stumps": self.stumps}


def _binned(train: DataFrame) -> tuple[DataFrame, list[list[float]]]:
    """The label and the bins of all inputs of each row, stored for many passes, and
    the thresholds between the bins of each input."""
    width = len(train.select("features").first()[0])
    shares = [i / STUMP_BINS for i in range(1, STUMP_BINS)]
    found = train.agg(*[F.percentile_approx(F.col("features")[j], shares, 10_000).alias(f"q{j}") for j in range(width)]).first()
    limits = [sorted(set(q)) for q in found]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = batch["features"].flatten().to_numpy(zero_copy_only=False).reshape(len(batch), width)
            bins = np.stack([np.searchsorted(limit, inputs[:, j]) for j, limit in enumerate(limits)], 1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([batch["label"], pa.array([row.tobytes() for row in bins], pa.binary())], ["label", "bins"])

    return cut_lineage(train.select("features", "label").mapInArrow(assign, "label double, bins binary")), limits


def _class_weights(binned: DataFrame, width: int, rules: list[tuple[int, int, float, float, float]]) -> np.ndarray:
    """Summed weights of the rows by input, bin and class.  A row weighs more with
    every rule (input, last bin on the left, left, right, alpha) that misses its label."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width, STUMP_BINS * 2))
        for batch in batches:
            bins = np.frombuffer(b"".join(batch["bins"].to_pylist()), np.uint8).reshape(len(batch), width)
            label = batch["label"].to_numpy()
            strength = np.zeros(len(batch))
            for j, last, left, right, alpha in rules:
                strength += alpha * (np.where(bins[:, j] <= last, left, right) != label)
            weight = np.exp(strength)
            for j in range(width):
                sums[j] += np.bincount(bins[:, j] * 2 + (label == 1.0), weight, STUMP_BINS * 2)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(sums.size, dtype=np.int32)), pa.array(sums.ravel())], ["cell", "weight"])

    cells = binned.mapInArrow(add, "cell int, weight double").groupBy("cell").agg(F.sum("weight").alias("weight")).toArrow()
    total = np.zeros(width * STUMP_BINS * 2)
    total[cells["cell"].to_numpy()] = cells["weight"].to_numpy()
    return total.reshape(width, STUMP_BINS, 2)


def _best_stump(weights: np.ndarray) -> tuple[int, int, float, float, float]:
    """The depth-1 tree of least Gini impurity: input, last bin on its left, both
    leaves' classes and the share of weight that it misses.  Ties go to the first
    input and bin; sums are rounded so that their order does not decide."""
    left = weights.cumsum(1)
    right = left[:, -1:] - left
    mixed = lambda side: side.prod(2) / np.maximum(side.sum(2), 1e-300)
    total = weights[0].sum()
    j, last = np.unravel_index(np.round((mixed(left) + mixed(right)) / total, 12).argmin(), left.shape[:2])
    sides = left[j, last], right[j, last]
    missed = round(float(sum(side.min() for side in sides) / total), 12)
    return int(j), int(last), *[float(side[1] > side[0]) for side in sides], missed


def _fit_adaboost(p: dict, train: DataFrame) -> StumpEnsemble:
    ship_package(train.sparkSession)
    binned, limits = _binned(train)
    rules = []
    while len(rules) < p["stages"]:
        j, last, left, right, missed = _best_stump(_class_weights(binned, len(limits), rules))
        if missed >= 0.5 and rules:  # no better than chance: boosting ends
            break
        sure = missed <= 0.0 or missed >= 0.5
        alpha = (1.0 if missed <= 0.0 else 1e-6) if sure else p["rate"] * math.log((1.0 - missed) / missed)
        rules.append((j, last, left, right, alpha))
        if sure:
            break
    return StumpEnsemble(p, [(j, float(limits[j][last]) if last < len(limits[j]) else math.inf, left, right, alpha) for j, last, left, right, alpha in rules])


class FourierKernelModel(Model):
    """Random Fourier features, a linear SVM and Platt scaling of its margin."""

    def __init__(self, params: dict, W: np.ndarray, b: np.ndarray, svc, platt):
        self.family, self.params = "kernel", params
        self.W, self.b, self.svc, self.platt = W, b, svc, platt

    def _features(self, df: DataFrame) -> DataFrame:
        from pyspark.sql.functions import pandas_udf

        W, b = self.W, self.b
        scale = math.sqrt(2.0 / W.shape[0])

        @pandas_udf("array<double>")
        def fourier(col: pd.Series) -> pd.Series:
            X = np.stack(col.to_numpy()) if len(col) else np.zeros((0, W.shape[1]))
            Z = scale * np.cos(X @ W.T + b)
            return pd.Series(list(Z))

        return df.withColumn("_rff", array_to_vector(fourier(F.col("features"))))

    def margin(self, df: DataFrame) -> DataFrame:
        out = self.svc.transform(self._features(df).withColumnRenamed("_rff", "_svc_in"))
        return out.withColumn("_m", array_to_vector(F.array(vector_to_array("rawPrediction")[1]))).drop(
            "_svc_in", "rawPrediction", "prediction")

    def probability(self, df: DataFrame) -> DataFrame:
        out = self.platt.transform(self.margin(df))
        return out.withColumn("prob_side1", vector_to_array("probability")[1]).drop(
            "_m", "rawPrediction", "probability", "prediction")

    def save(self, path: str) -> None:
        self.svc.write().overwrite().save(f"{path}/svc")
        self.platt.write().overwrite().save(f"{path}/platt")

    def meta(self) -> dict:
        return {**super().meta(), "W": self.W.tolist(), "b": self.b.tolist()}


def _fit_kernel(p: dict, train: DataFrame, components: int = 256) -> FourierKernelModel:
    ship_package(train.sparkSession)
    width = len(train.select("features").first()[0])
    if p["gamma"] == "scale":
        s = train.select(F.aggregate("features", F.lit(0.0), lambda a, x: a + x).alias("s"),
                         F.aggregate("features", F.lit(0.0), lambda a, x: a + x * x).alias("q")).agg(
            F.sum("s").alias("s"), F.sum("q").alias("q"), F.count(F.lit(1)).alias("n")).first()
        cells = s["n"] * width
        var = s["q"] / cells - (s["s"] / cells) ** 2 if cells else 0.0
        gamma = 1.0 / (width * var) if var > 0 else 1.0
    else:
        gamma = 1.0 / width
    rng = np.random.default_rng(SEED)
    W = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(components, width))
    b = rng.uniform(0.0, 2.0 * math.pi, size=components)
    shell = FourierKernelModel(p, W, b, None, None)
    n = train.count()
    data = shell._features(train).withColumnRenamed("_rff", "_svc_in")
    svc = LinearSVC(featuresCol="_svc_in", labelCol="label", regParam=1.0 / (p["C"] * n), maxIter=100,
                    standardization=False)
    if p.get("balanced"):
        data = data.withColumn("_w", _balanced_weights(train))
        svc.setWeightCol("_w")
    svc_model = svc.fit(data)
    shell.svc = svc_model
    platt = LogisticRegression(featuresCol="_m", labelCol="label", regParam=1e-6, maxIter=100).fit(
        shell.margin(train))
    shell.platt = platt
    return shell


class XGBoostModel(MLlibModel):
    """The optional xgboost Spark estimator's model."""


def _fit_xgboost(p: dict, train: DataFrame) -> Model:
    from xgboost.spark import SparkXGBClassifier

    est = SparkXGBClassifier(features_col="_vec", label_col="label", n_estimators=p["stages"],
                             max_depth=p["depth"], learning_rate=p["rate"], random_state=SEED)
    return XGBoostModel("regularized_boosting", p, est.fit(_vec(train)))


def fit(family: str, params: dict, train: DataFrame, max_iter: int = 100) -> Model:
    """Fit one family with one setting on training rows."""
    if family == "regularized_boosting":
        import importlib.util

        if importlib.util.find_spec("xgboost") is None:
            raise FamilyUnavailable("regularized_boosting needs the xgboost package")
        return _fit_xgboost(params, train)
    if family == "adaboost":
        return _fit_adaboost(params, train)
    if family == "kernel":
        return _fit_kernel(params, train)
    return _fit_mllib(family, params, train, max_iter)


def fit_grid(family: str, grid: list[dict], train: DataFrame) -> Iterator[Model]:
    """The models of several settings, in their order.

    Boosted models that differ in their number of stages only share one fit: the
    shorter are the first stages of the longest.
    """
    fitted: dict[str, Model] = {}
    for setting in grid:
        if family not in ("adaboost", "gradient_boosting"):
            yield fit(family, setting, train)
            continue
        kin = [other for other in grid if {**other, "stages": 0} == {**setting, "stages": 0}]
        key = setting_json({**setting, "stages": 0})
        if key not in fitted:
            fitted[key] = fit(family, max(kin, key=lambda other: other["stages"]), train)
        yield fitted[key].first_stages(setting)


class EstimatorModel:
    """A fitted MLlib classifier of any kind, with the predictions that it makes itself."""

    def __init__(self, model):
        self.model = model

    def score(self, df: DataFrame) -> DataFrame:
        return self.model.transform(_vec(df)).drop("_vec")


def fit_estimator(estimator, train: DataFrame) -> EstimatorModel:
    """Fit an MLlib classifier on training rows."""
    columns = {estimator.getParam("featuresCol"): "_vec", estimator.getParam("labelCol"): "label"}
    return EstimatorModel(estimator.fit(_vec(train), columns))


def accuracy(scored: DataFrame) -> float:
    r = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).first()
    return float(r["a"]) if r["a"] is not None else float("nan")


def setting_json(params: dict) -> str:
    return json.dumps(params, sort_keys=True)


def save_model(model: Model, path: str) -> None:
    """Persist a fitted model: its metadata as JSON and MLlib stages beside it."""
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    if hasattr(model, "save"):
        model.save(path)
    spark.createDataFrame([(json.dumps(model.meta()),)], "meta string").coalesce(1) \
        .write.mode("overwrite").text(f"{path}/meta")


def load_model(path: str) -> Model:
    from pyspark.ml.classification import LinearSVCModel, LogisticRegressionModel
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    family, params = meta["family"], meta["params"]
    if family == "adaboost":
        return StumpEnsemble(params, [tuple(s) for s in meta["stumps"]])
    if family == "kernel":
        return FourierKernelModel(params, np.array(meta["W"]), np.array(meta["b"]),
                                  LinearSVCModel.load(f"{path}/svc"), LogisticRegressionModel.load(f"{path}/platt"))
    return MLlibModel.load(family, params, path)
