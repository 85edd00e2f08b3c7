"""ringledger: Spark-native analytics for logs of two-sided contests.

The package turns stored result pages and raw bout tables into clean, typed
bouts, computes every competitor's history as it stood just before each bout,
builds time-ordered training sets, fits and selects classifiers with Spark
MLlib, and scores announced or hypothetical matchups in bulk.

Every operator is a lazy ``DataFrame -> DataFrame`` function; jobs in
:mod:`ringledger.plans` compose them over tables found under a root path.
"""

__all__ = ["spec"]
