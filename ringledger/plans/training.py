"""Jobs that turn the feature table into labelled, split, preprocessed model rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.operators import modeling as M
from ringledger.plans import history as J
from ringledger.session import stored_table


def balance_sides(spark: SparkSession, root: str) -> DataFrame:
    """Modelled bouts with about half the sides swapped and a binary label."""
    return M.balance_sides(J.build_feature_table(spark, root))


def labelled_rows(spark: SparkSession, root: str, differential_only: bool = True) -> DataFrame:
    """Balanced and labelled bouts with their split, stored for several passes: the
    columns that model inputs are made of, without both sides' own values if only
    differentials are."""
    return _split_rows(balance_sides(spark, root).select(*M.source_columns(differential_only)))


def _split_rows(labelled: DataFrame) -> DataFrame:
    return M.temporal_split(stored_table(labelled))


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    """70/15/15 time-ordered cut of the labelled bouts."""
    return _split_rows(balance_sides(spark, root).select("seq", "bout_url", "event_date")).select("seq", "bout_url", "event_date", "row_index", "split")


def time_series_folds(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """Expanding validation folds over the training rows."""
    split = temporal_split(spark, root)
    return M.time_series_folds(split.where(F.col("split") == "train"), k)


class Prepared:
    """The labelled split rows, the fitted preprocessor and the model table."""

    def __init__(self, rows: DataFrame, pre: M.Preprocessor, table: DataFrame):
        self.rows, self.pre, self.table = rows, pre, table

    def split(self, name: str) -> DataFrame:
        return self.table.where(F.col("split") == name)


def prepare(spark: SparkSession, root: str, differential_only: bool = True) -> Prepared:
    """Balance, split, fit the preprocessor on training rows and build the
    model table (stored once)."""
    return prepare_rows(labelled_rows(spark, root, differential_only), differential_only)


def prepare_rows(rows: DataFrame, differential_only: bool) -> Prepared:
    """The model table of labelled and split rows, with differentials only or with
    both sides' own values too."""
    pre = M.fit_preprocessor(rows.where(F.col("split") == "train"), differential_only)
    table = pre.transform(rows).select("seq", "bout_url", "event_date", "split", "swapped", "label",
                                       "features", "row_index")
    return Prepared(rows, pre, stored_table(table))


def fit_preprocessor(spark: SparkSession, root: str) -> DataFrame:
    """Every model input with its fitted median, mean and scale."""
    rows = labelled_rows(spark, root)
    pre = M.fit_preprocessor(rows.where(F.col("split") == "train"))
    return spark.createDataFrame(
        pre.rows(), "position int, source_column string, category string, median double, mean double, scale double")


def approximate_training_medians(spark: SparkSession, root: str) -> DataFrame:
    """Bounded-memory medians of the numeric inputs over training rows."""
    rows = labelled_rows(spark, root)
    return M.approximate_medians(rows.where(F.col("split") == "train"))


def prepare_training_splits(spark: SparkSession, root: str) -> DataFrame:
    """The preprocessed model table: one row per labelled bout."""
    return prepare(spark, root).table.drop("row_index")


def summary(prep: Prepared) -> DataFrame:
    """Row counts and date ranges per split and overall, with the input width."""
    spark = prep.rows.sparkSession
    rows = prep.rows.select("split", "event_date")
    per = rows.groupBy("split").agg(F.count(F.lit(1)).alias("n_rows"), F.min("event_date").alias("first_date"),
                                    F.max("event_date").alias("last_date"))
    total = rows.agg(F.count(F.lit(1)).alias("n_rows"), F.min("event_date").alias("first_date"),
                     F.max("event_date").alias("last_date")).withColumn("split", F.lit("all"))
    names = spark.createDataFrame([(s,) for s in ("train", "val", "test", "all")], "split string")
    stats = per.unionByName(total)
    return names.join(stats, "split", "left").select(
        "split", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
        "first_date", "last_date", F.lit(prep.pre.width).cast("int").alias("n_features"))


def split_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per-split row counts, date ranges and model input width."""
    return summary(prepare(spark, root))


def run_prepare_training_splits(spark: SparkSession, root: str, out: str) -> Prepared:
    """Write the model table partitioned by split, the fitted preprocessor and
    the split summary (JSON) under ``out``."""
    prep = prepare(spark, root)
    save_prepared(prep, out)
    return prep


def save_prepared(prep: Prepared, out: str) -> None:
    """Write a model table, its preprocessor and its summary under ``out``."""
    prep.table.drop("row_index").write.mode("overwrite").partitionBy("split").parquet(f"{out}/model_table")
    prep.table.sparkSession.createDataFrame([(prep.pre.to_json(),)], "preprocessor string") \
        .write.mode("overwrite").text(f"{out}/preprocessor")
    summary(prep).coalesce(1).write.mode("overwrite").json(f"{out}/split_summary")


def rank_features_by_mutual_information(spark: SparkSession, root: str, k: int = 40) -> DataFrame:
    """Model inputs by mutual information with the label on training rows,
    flagging the ``k`` kept for model search."""
    prep = prepare(spark, root)
    names = [src if cat is None else f"{src}={cat}" for src, cat, *_ in prep.pre.inputs]
    mi = M.mutual_information(prep.split("train"), names)
    keep = set(M.top_k(mi, k))
    return mi.withColumn("kept", F.col("position").isin(*keep) if keep else F.lit(False))


def model_dir(spark: SparkSession, name: str) -> str:
    """The folder of a saved model.

    Models lie in the shared folder that the setting ``spark.ringledger.models``
    names or, without it, in the session's warehouse, so later sessions find them.
    """
    base = spark.conf.get("spark.ringledger.models", None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/ringledger-models"
    return f"{base.rstrip('/')}/{name}"


def load_training_splits(spark: SparkSession, out: str) -> tuple[DataFrame, M.Preprocessor]:
    """Reload a model table and its preprocessor written by
    :func:`run_prepare_training_splits`."""
    table = spark.read.parquet(f"{out}/model_table")
    pre = M.Preprocessor.from_json(spark.read.text(f"{out}/preprocessor").first()[0])
    return table, pre
