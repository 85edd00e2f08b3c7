"""Fixity audits of replicated web archives with Merkle trees.

Each record of an archive file is hashed with its place, then ranges of
offsets are hashed over what they hold, in order, range over range up to one
root per file.  Two replicas are compared from the roots: only where hashes
differ are the ranges below looked at, so an intact file costs one comparison
and damage is located in as many steps as the tree has levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ringledger.session import cut_lineage

RANGE = 1 << 16  # bytes of offsets that the lowest ranges cover
FAN = 16  # ranges that the next larger range holds


def pack_pages(pages: DataFrame, per_archive: int = 1000) -> DataFrame:
    """Write pages as WARC response records.

    ``pages`` has page_id, url and html.  Pages of ``per_archive`` consecutive
    ids go to one archive file, in the order of their ids.  Returns archive,
    page_id, size (bytes) and record (binary).  A null url or html is written
    as empty; pages without id share an archive of their own, numbered -1.
    """
    body = F.coalesce("html", F.lit(""))
    head = F.concat(F.lit("WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
                    F.lit("\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    record = F.concat(head, body, F.lit("\r\n\r\n"))
    return pages.select(F.coalesce(F.floor(F.col("page_id") / per_archive), F.lit(-1)).cast("long").alias("archive"), "page_id",
                        F.octet_length(record).cast("long").alias("size"), record.cast("binary").alias("record"))


def hash_records(records: DataFrame) -> DataFrame:
    """Leaves of the trees: archive, offset, page_id, size and hash of each
    record.

    Records lie in their file in the order of page_id, each as long as its
    catalogued ``size``.  Only hashes and sizes are moved to add these up.  A
    null record (one that cannot be read) takes its place but has no leaf.
    """
    hashed = records.filter("archive is not null").select("archive", "page_id", "size", F.sha2("record", 256).alias("hash"))
    before = Window.partitionBy("archive").orderBy("page_id", "size", "hash").rowsBetween(Window.unboundedPreceding, -1)
    placed = hashed.withColumn("offset", F.coalesce(F.sum("size").over(before), F.lit(0)).cast("long"))
    return cut_lineage(placed.filter("hash is not null"))


def _levels(leaves: DataFrame, height: int) -> list[DataFrame]:
    """The ranges' hashes, from the lowest level to the roots: archive, place
    (number of the range on its level) and hash."""
    written = F.concat_ws(":", "offset", "size", "hash")
    level = leaves.groupBy("archive", F.expr(f"offset div {RANGE}").alias("place")).agg(
        F.sha2(F.array_join(F.array_sort(F.collect_list(F.struct("offset", written.alias("w")))).getField("w"), ","), 256).alias("hash"))
    levels = [cut_lineage(level)]
    for _ in range(height):
        below = levels[-1].select("archive", F.expr(f"place div {FAN}").alias("parent"), "place", F.concat_ws(":", "place", "hash").alias("w"))
        levels.append(below.groupBy("archive", F.col("parent").alias("place")).agg(
            F.sha2(F.array_join(F.array_sort(F.collect_list(F.struct("place", "w"))).getField("w"), ","), 256).alias("hash")))
    return levels


def _differences(original: DataFrame, replica: DataFrame, place: str) -> DataFrame:
    a, b = original.withColumnRenamed("hash", "original_hash"), replica.withColumnRenamed("hash", "replica_hash")
    return a.join(b, ["archive", place], "full").filter(~F.col("original_hash").eqNullSafe(F.col("replica_hash")))


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """Locate the records in which a replica differs from the original.

    Both have archive (number of the file), page_id, size and record, as
    :func:`pack_pages` returns them; other columns are ignored.  Returns
    archive, offset, status (``changed``, ``missing`` in the replica or
    ``added`` to it), original_hash and replica_hash.  Equal replicas, empty
    ones too, give no rows.  A record that is not even catalogued in the
    replica moves all later ones of its file, and these are reported too.
    """
    sides = [hash_records(x) for x in (original, replica)]
    last = max(x.agg(F.coalesce(F.max("offset"), F.lit(0))).first()[0] for x in sides)
    height = 0
    while last // (RANGE * FAN ** height):
        height += 1
    trees = [_levels(x, height) for x in sides]
    suspect = _differences(trees[0][-1], trees[1][-1], "place").select("archive", "place")
    for a, b in zip(trees[0][-2::-1], trees[1][-2::-1]):
        parent = suspect.withColumnRenamed("place", "parent")
        below = [x.withColumn("parent", F.expr(f"place div {FAN}")).join(parent, ["archive", "parent"], "left_semi").drop("parent") for x in (a, b)]
        suspect = _differences(*below, "place").select("archive", "place")
    found = cut_lineage(suspect)
    leaves = [x.withColumn("place", F.expr(f"offset div {RANGE}")).join(found, ["archive", "place"], "left_semi").select("archive", "offset", "hash") for x in sides]
    status = F.when(F.col("replica_hash").isNull(), "missing").when(F.col("original_hash").isNull(), "added").otherwise("changed")
    return _differences(*leaves, "offset").select("archive", "offset", status.alias("status"), "original_hash", "replica_hash")
