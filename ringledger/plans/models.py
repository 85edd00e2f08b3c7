"""Model fitting, search, selection and evaluation jobs."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.functions import round_half_up
from ringledger.operators import classifiers as C
from ringledger.operators import modeling as M
from ringledger.plans import training as T
from ringledger.session import stored_table
from ringledger.sources.tables import path_exists

log = logging.getLogger(__name__)

K_CHOICES = [None, 50, 40, 35, 30]
QUICK_K = [40]


class Bundle:
    """A fitted model with the preprocessor and input selection it expects."""

    def __init__(self, pre: M.Preprocessor, positions: list[int], model: C.Model, info: dict | None = None):
        self.pre, self.positions, self.model, self.info = pre, positions, model, info or {}

    def inputs(self, rows: DataFrame) -> DataFrame:
        """Feature-table rows to selected model inputs."""
        return M.select_inputs(self.pre.transform(rows), self.positions)

    def score_inputs(self, model_rows: DataFrame) -> DataFrame:
        return self.model.score(M.select_inputs(model_rows, self.positions))

    def save(self, path: str) -> None:
        spark = SparkSession.getActiveSession()
        doc = {"preprocessor": self.pre.to_json(), "positions": self.positions, "info": self.info}
        spark.createDataFrame([(json.dumps(doc),)], "doc string").coalesce(1) \
            .write.mode("overwrite").text(f"{path}/bundle")
        C.save_model(self.model, f"{path}/model")

    @classmethod
    def load(cls, path: str) -> "Bundle":
        spark = SparkSession.getActiveSession()
        doc = json.loads(spark.read.text(f"{path}/bundle").first()[0])
        return cls(M.Preprocessor.from_json(doc["preprocessor"]), doc["positions"],
                   C.load_model(f"{path}/model"), doc.get("info"))


def _root_tag(root: str) -> str:
    return hashlib.sha1(root.encode()).hexdigest()[:12]


def _fit_and_score(spark: SparkSession, root: str, family: str) -> DataFrame:
    prep = T.prepare(spark, root)
    width = prep.pre.width
    model = C.fit(family, C.DEFAULTS[family], prep.split("train"))
    Bundle(prep.pre, list(range(width)), model, {"family": family}).save(
        T.model_dir(spark, f"{family}-{_root_tag(root)}"))
    scored = model.score(prep.split("test"))
    return scored.select("seq", "bout_url", "label", "prob_side1", "prediction")


def fit_logistic(spark: SparkSession, root: str) -> DataFrame:
    """L2 logistic regression (C=1) fitted on training rows, scored on test rows."""
    return _fit_and_score(spark, root, "logistic")


def fit_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Bagged forest (100 trees, depth 6, 4 rows per leaf) scored on test rows."""
    return _fit_and_score(spark, root, "random_forest")


def fit_unbagged_forest(spark: SparkSession, root: str) -> DataFrame:
    """Forest without resampling (random feature choice) scored on test rows."""
    return _fit_and_score(spark, root, "unbagged_forest")


def fit_gradient_boosting(spark: SparkSession, root: str) -> DataFrame:
    """Gradient-boosted trees (200 stages, depth 4, rate 0.1) scored on test rows."""
    return _fit_and_score(spark, root, "gradient_boosting")


def fit_adaboost(spark: SparkSession, root: str) -> DataFrame:
    """SAMME-boosted stumps (50 stages, rate 1) scored on test rows."""
    return _fit_and_score(spark, root, "adaboost")


def fit_kernel_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Approximate radial-basis kernel machine with calibrated probabilities."""
    return _fit_and_score(spark, root, "kernel")


def fit_mlp(spark: SparkSession, root: str) -> DataFrame:
    """Feed-forward network with one hidden layer of 64 units."""
    return _fit_and_score(spark, root, "mlp")


def fit_regularized_boosting(spark: SparkSession, root: str) -> DataFrame:
    """The optional regularised boosting candidate, or a row saying it was skipped."""
    import importlib.util

    if importlib.util.find_spec("xgboost") is None:
        return spark.createDataFrame(
            [("regularized_boosting", "skipped", "the optional xgboost package is not installed",
              None, None, None, None, None)],
            "family string, status string, reason string, seq bigint, bout_url string, label double, "
            "prob_side1 double, prediction double")
    try:
        out = _fit_and_score(spark, root, "regularized_boosting")
        return out.select(F.lit("regularized_boosting").alias("family"), F.lit("fitted").alias("status"),
                          F.lit(None).cast("string").alias("reason"), "seq", "bout_url", "label",
                          "prob_side1", "prediction")
    except C.FamilyUnavailable as exc:
        return spark.createDataFrame(
            [("regularized_boosting", "skipped", str(exc), None, None, None, None, None)],
            "family string, status string, reason string, seq bigint, bout_url string, label double, "
            "prob_side1 double, prediction double")


def _folds(train: DataFrame, k: int) -> list[tuple[DataFrame, DataFrame]]:
    """Expanding time-ordered folds over the training rows, each stored once."""
    n = train.count()
    t = int(n * 0.15)
    out = []
    ordered = train.withColumn("_r", F.col("row_index"))
    for i in range(k):
        start, end = n - (k - i) * t, n - (k - i - 1) * t
        fit_rows = stored_table(ordered.where(F.col("_r") < start).drop("_r"))
        test_rows = stored_table(ordered.where((F.col("_r") >= start) & (F.col("_r") < end)).drop("_r"))
        out.append((fit_rows, test_rows))
    return out


def search(train: DataFrame, fit_grid: Callable, grid: list[dict], k: int) -> list[dict]:
    """Mean fold accuracy of every setting; the best (earliest on ties) is chosen.

    ``fit_grid(grid, rows)`` returns a model per setting, whose ``score`` adds ``prediction``.
    """
    folds = _folds(train, k)
    accuracies = [[C.accuracy(model.score(test_rows)) for model in fit_grid(grid, fit_rows)] for fit_rows, test_rows in folds]
    rows = []
    for setting, *accs in zip(grid, *accuracies):
        mean = sum(accs) / len(accs)
        rows.append({"setting": C.setting_json(setting), "params": setting,
                     "mean_accuracy": float(f"{mean:.12f}"), "n_folds": len(folds)})
    best = max(range(len(rows)), key=lambda i: (round(rows[i]["mean_accuracy"], 4), -i))
    for i, r in enumerate(rows):
        r["chosen"] = i == best
    return rows


def grid_search_family(spark: SparkSession, root: str, family: str = "logistic", quick: bool = False,
                       k_features: int | None = None) -> DataFrame:
    """Every grid setting of one family scored by mean accuracy over time-ordered folds."""
    prep = T.prepare(spark, root)
    positions = _positions(prep, k_features)
    grid = C.QUICK_GRIDS.get(family, C.GRIDS[family][:1]) if quick else C.GRIDS[family]
    train = M.select_inputs(prep.split("train"), positions)
    rows = search(train, partial(C.fit_grid, family), grid, 2 if quick else 3)
    best = next(r for r in rows if r["chosen"])
    C.fit(family, best["params"], train)
    return spark.createDataFrame(
        [(family, r["setting"], round(r["mean_accuracy"], 4), r["n_folds"], r["chosen"]) for r in rows],
        "family string, setting string, mean_accuracy double, n_folds int, chosen boolean")


def _tree(setting: dict) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(maxDepth=setting["max_depth"], seed=C.SEED)


def search_classifier(train: DataFrame, make: Callable, grid: list[dict], k: int = 3) -> tuple[list[dict], C.EstimatorModel]:
    """Search the settings of any MLlib classifier over time-ordered folds.

    ``make(setting)`` returns the unfitted classifier.  The result is a row per
    setting and the model of the chosen one, fitted on all training rows.
    """
    def fit(setting: dict, rows: DataFrame) -> C.EstimatorModel:
        return C.fit_estimator(make(setting), rows)

    rows = search(train, lambda settings, rows: (fit(setting, rows) for setting in settings), grid, k)
    return rows, fit(next(r["params"] for r in rows if r["chosen"]), train)


def search_any_classifier(spark: SparkSession, root: str, make: Callable = _tree, grid: list[dict] | None = None,
                          k: int = 3) -> DataFrame:
    """Mean fold accuracy of every setting of a caller's classifier; by default a
    decision tree of depth 2, 4, 6 or 8."""
    grid = [{"max_depth": depth} for depth in (2, 4, 6, 8)] if grid is None else grid
    rows, _ = search_classifier(T.prepare(spark, root).split("train"), make, grid, k)
    return spark.createDataFrame([(r["setting"], r["n_folds"], round(r["mean_accuracy"], 4), r["chosen"]) for r in rows],
                                 "setting string, n_folds int, mean_accuracy double, chosen boolean")


def compare_input_sets(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of the same logistic regression on differentials alone and on all
    numeric inputs.  Each set's preprocessor and model table are saved by its name."""
    split_rows, out = T.labelled_rows(spark, root, differential_only=False), []
    for name, differential_only in (("differential", True), ("all", False)):
        prep = T.prepare_rows(split_rows, differential_only)
        T.save_prepared(prep, T.model_dir(spark, f"{name}-inputs-{_root_tag(root)}"))
        model = C.fit("logistic", C.DEFAULTS["logistic"], prep.split("train"))
        out.append((name, len(M.numeric_names(differential_only)), prep.pre.width,
                    *[_r4(C.accuracy(model.score(prep.split(s)))) for s in ("train", "val", "test")]))
    return spark.createDataFrame(out, "input_set string, n_numeric int, n_inputs int, train_accuracy double, "
                                      "val_accuracy double, test_accuracy double")


def backtest_predictions(spark: SparkSession, root: str, first_year: int = 2022) -> DataFrame:
    """Stated confidence against actual accuracy, had each year been predicted from
    the bouts before it."""
    return backtest(stored_table(T.balance_sides(spark, root).select(*M.source_columns())), first_year)


def backtest(labelled: DataFrame, first_year: int) -> DataFrame:
    """Results per year and confidence band of labelled rows.  The first year of all
    has no earlier bouts to learn from and is left out."""
    year = F.year("event_date")
    years = sorted(r[0] for r in labelled.select(year).distinct().collect())[1:]
    parts = []
    for y in (y for y in years if y >= first_year):
        past = labelled.where(year < y)
        pre = M.fit_preprocessor(past)
        model = C.fit("logistic", C.DEFAULTS["logistic"], pre.transform(past))
        parts.append(model.score(pre.transform(labelled.where(year == y))).select(
            year.alias("year"), F.greatest("prob_side1", 1 - F.col("prob_side1")).alias("confidence"),
            (F.col("prediction") == F.col("label")).cast("long").alias("correct")))
    scored = reduce(DataFrame.unionByName, parts, labelled.sparkSession.createDataFrame([], "year int, confidence double, correct long"))
    reached = F.array(*[F.when(F.col("confidence") >= b, F.lit(b)) for b in (0.5, 0.6, 0.7, 0.8, 0.9)])
    return scored.groupBy("year", F.array_max(reached).alias("band")).agg(
        F.count("*").alias("n_bouts"), F.sum("correct").alias("n_correct"), round_half_up(F.avg("confidence"), 4).alias("mean_confidence"),
        round_half_up(F.avg("correct"), 4).alias("accuracy"))


def _positions(prep: T.Prepared, k: int | None) -> list[int]:
    if k is None or k >= prep.pre.width:
        return list(range(prep.pre.width))
    names = [src if cat is None else f"{src}={cat}" for src, cat, *_ in prep.pre.inputs]
    return M.top_k(M.mutual_information(prep.split("train"), names), k)


def leaderboard(prep: T.Prepared, quick: bool = True) -> list[dict]:
    """Chosen setting per (k, family), refitted on training rows and scored on validation rows."""
    ks = QUICK_K if quick else K_CHOICES
    families = C.QUICK_FAMILIES if quick else C.FAMILIES
    out = []
    for k in ks:
        positions = _positions(prep, k)
        for family in families:
            try:
                grid = C.QUICK_GRIDS[family] if quick else C.GRIDS[family]
                train = M.select_inputs(prep.split("train"), positions)
                rows = search(train, partial(C.fit_grid, family), grid, 2 if quick else 3)
                best = next(r for r in rows if r["chosen"])
                model = C.fit(family, best["params"], train)
                val = C.accuracy(model.score(M.select_inputs(prep.split("val"), positions)))
            except Exception as problem:  # one family must not stop the search
                log.warning("%s is left out of the search: %s", family, problem)
                continue
            out.append({"k_features": 0 if k is None else k, "family": family, "params": best["params"],
                        "val_accuracy": val, "positions": positions})
    order = sorted(range(len(out)), key=lambda i: (-round(out[i]["val_accuracy"], 4), i))
    for rank, i in enumerate(order, start=1):
        out[i]["rank"] = rank
    return out


def select_best_model(spark: SparkSession, root: str, quick: bool = True) -> DataFrame:
    """Candidates by validation accuracy; rank 1 is the winner."""
    board = leaderboard(T.prepare(spark, root), quick)
    return spark.createDataFrame(
        [(r["k_features"], r["family"], round(r["val_accuracy"], 4), r["rank"]) for r in board],
        "k_features int, family string, val_accuracy double, rank int")


def _split_accuracy(bundle: Bundle, prep: T.Prepared) -> DataFrame:
    scored = bundle.score_inputs(prep.table)
    return scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((F.col("prediction") == F.col("label")).cast("long")).alias("n_correct"))


def tuned_bundle(spark: SparkSession, root: str, quick: bool = True,
                 prep: T.Prepared | None = None) -> tuple[Bundle, T.Prepared, dict]:
    """Search, select, refit the winner on training plus validation rows and save it."""
    prep = prep or T.prepare(spark, root)
    board = leaderboard(prep, quick)
    win = next(r for r in board if r["rank"] == 1)
    refit_rows = M.select_inputs(prep.table.where(F.col("split").isin("train", "val")), win["positions"])
    model = C.fit(win["family"], win["params"], refit_rows)
    info = {"family": win["family"], "k_features": win["k_features"], "params": win["params"],
            "val_accuracy": win["val_accuracy"]}
    bundle = Bundle(prep.pre, win["positions"], model, info)
    bundle.save(T.model_dir(spark, f"tuned-{_root_tag(root)}"))
    return bundle, prep, info


MODEL_SUMMARY = ("model string, k_features int, train_accuracy double, val_accuracy double, test_accuracy double, "
                 "n_train bigint, n_val bigint, n_test bigint, n_features_used int, hyperparameters string")
BASELINE_SUMMARY = ("model string, train_accuracy double, test_accuracy double, n_train bigint, n_test bigint, "
                    "n_features_used int")


def train_tuned_model(spark: SparkSession, root: str, quick: bool = True, prep: T.Prepared | None = None) -> DataFrame:
    """Summary of the selected, refitted model with its accuracies and sizes."""
    bundle, prep, info = tuned_bundle(spark, root, quick, prep)
    acc = {r["split"]: r for r in _split_accuracy(bundle, prep).collect()}

    def a(s):
        r = acc.get(s)
        return None if r is None or not r["n_rows"] else r["n_correct"] / r["n_rows"]

    def n(s):
        return acc[s]["n_rows"] if s in acc else 0

    row = (info["family"], int(info["k_features"]), _r4(a("train")), _r4(info["val_accuracy"]), _r4(a("test")),
           n("train"), n("val"), n("test"), len(bundle.positions), json.dumps(info["params"], sort_keys=True))
    return spark.createDataFrame([row], MODEL_SUMMARY)


def _r4(x):
    import math
    return None if x is None else math.floor(x * 10000 + 0.5) / 10000


def saved_bundle(spark: SparkSession, root: str) -> Bundle:
    """The saved tuned model for ``root``; trained (quick preset) when none is saved yet."""
    path = T.model_dir(spark, f"tuned-{_root_tag(root)}")
    if not path_exists(spark, f"{path}/bundle"):
        tuned_bundle(spark, root, quick=True)
    return Bundle.load(path)


def accuracy_by_split(spark: SparkSession, root: str) -> DataFrame:
    """Share of correct predictions of the final model per split."""
    bundle = saved_bundle(spark, root)
    prep = T.prepare(spark, root)
    acc = _split_accuracy(bundle, prep)
    return acc.select("split", "n_rows", "n_correct",
                      round_half_up(F.col("n_correct") / F.col("n_rows"), 4).alias("accuracy"))


BASELINES = [("logistic", "logistic", {"C": 1.0, "balanced": False}, 1000),
             ("random_forest", "random_forest", {"trees": 100, "depth": 5, "leaf": 1}, 100),
             ("gradient_boosting", "gradient_boosting", {"stages": 100, "depth": 3, "rate": 0.1}, 100)]


def train_baseline_models(spark: SparkSession, root: str, prep: T.Prepared | None = None) -> DataFrame:
    """Untuned logistic, forest and boosting models: train and test accuracy."""
    prep = prep or T.prepare(spark, root)
    train, test = prep.split("train"), prep.split("test")
    n_train, n_test = train.count(), test.count()
    rows = []
    for name, family, params, iters in BASELINES:
        model = C.fit(family, params, train, max_iter=iters)
        rows.append((name, _r4(C.accuracy(model.score(train))), _r4(C.accuracy(model.score(test))),
                     n_train, n_test, prep.pre.width))
    return spark.createDataFrame(rows, BASELINE_SUMMARY)
