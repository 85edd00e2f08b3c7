"""Connected components of a link table by repeated joins.

Each pass replaces links by links towards the smallest known neighbour, first
among larger neighbours, then among smaller ones, until every component is a
star around its smallest node.  No neighbourhood is ever gathered into one
row; a node with very many neighbours only takes part in joins, where a large
partition can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringledger.session import cut_lineage


def _towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """One half pass over directed links ``a -> b``."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    if not larger:
        moved = moved.unionByName(least.select("a", F.col("least").alias("b")))
    return moved.filter("a <> b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that has a link: ``node``, ``component``
    (its smallest node).

    ``links`` has two columns, read in order, of one orderable type.  Links
    with a null end, links of a node with itself and repeated links have no
    effect; an empty table gives an empty result.
    """
    first, second = links.columns[:2]
    now = cut_lineage(links.select(F.greatest(first, second).alias("a"), F.least(first, second).alias("b"))
                      .filter(F.col(first).isNotNull() & F.col(second).isNotNull()).filter("a <> b").distinct())
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = state
        both = now.unionByName(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        # larger neighbours are linked to the smallest one; then each node's smaller neighbours are
        large = _towards_smallest(both, True).filter("a > b")
        now = cut_lineage(_towards_smallest(large, False).select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
