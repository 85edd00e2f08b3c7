"""Even shards that keep linked documents together, by label propagation.

Documents are linked through groups they share, such as equal texts; a group
stands for links between all its members without listing them.  Every document
starts on a shard of its own choosing.  In each pass it learns, by joins with
the member counts of its groups, on which shard most of its neighbours are, and
moves there if that shard's quota has room; where more documents want in than
fit, a share of them goes.  In the last pass all may go: then the documents are
put in the order of shard and group and cut into runs of equal length, so that
the shards' row counts differ by one at most and few groups are cut.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ringledger.operators.ordering import dense_positions
from ringledger.session import cut_lineage

PASSES = 5  # passes of label propagation; it ends sooner when nobody wants to move
SLACK = 0.1  # room above an equal share that a shard has between passes


def _pass(state: DataFrame, shards: int, number: int, room: float) -> tuple[DataFrame, int]:
    """One pass; returns the new state and how many documents wanted to move."""
    linked = state.filter(F.size("groups") > 0)
    members = linked.select("row", "shard", F.explode("groups").alias("group"))
    counts = (members.groupBy("group", "shard").agg(F.count("*").alias("n"))
              .groupBy("group").agg(F.collect_list(F.struct("shard", "n")).alias("counts")))  # one entry per shard at most
    # of shards with as many neighbours, all members of a group prefer the same
    pull = (members.select("row", "group").join(counts, "group").select("row", "group", F.inline("counts"))
            .groupBy("row", "shard").agg(F.sum("n").alias("n"), F.max(F.xxhash64("group", "shard")).alias("taste"))
            .groupBy("row").agg(F.max(F.struct("n", "taste", "shard")).alias("top"))
            .select("row", F.col("top.shard").alias("best")))
    wishes = cut_lineage(state.join(pull, "row", "left").withColumn("best", F.coalesce("best", "shard")))

    loads = wishes.groupBy("shard").agg(F.count("*").alias("load"))
    wanted = wishes.filter("best <> shard").groupBy(F.col("best").alias("shard")).agg(F.count("*").alias("wanted"))
    table = {r["shard"]: r for r in loads.join(wanted, "shard", "full").na.fill(0).collect()}  # a row per shard
    share = [min(1.0, max(0.0, room - r["load"]) / r["wanted"]) if (r := table.get(s)) and r["wanted"] else 1.0 for s in range(shards)]
    draw = F.pmod(F.xxhash64("row", F.lit(number)), F.lit(1_000_003)) / 1_000_003
    moved = F.when(draw < F.element_at(F.array(*map(F.lit, share)), F.col("best") + 1), F.col("best")).otherwise(F.col("shard"))
    return wishes.withColumn("shard", moved).drop("best"), sum(r["wanted"] for r in table.values())


def balanced_shards(docs: DataFrame, shards: int, passes: int = PASSES) -> DataFrame:
    """Deal the rows of ``docs`` to ``shards`` shards of equal row counts.

    ``docs`` has a column ``groups``, an array of the groups through which a
    row is linked (empty or null: with nothing).  Returns its other columns
    with ``shard`` (from 0) and ``slot`` (place in the shard, from 0 without
    gaps).  Repeated rows are dealt one by one; an empty table stays empty.
    """
    own = [c for c in docs.columns if c != "groups"]
    rows = cut_lineage(docs.select(F.struct(*own).alias("kept"), F.coalesce("groups", F.array().cast(docs.schema["groups"].dataType)).alias("groups"))
                       ).withColumn("row", F.monotonically_increasing_id())
    total = rows.count()
    state = rows.select("row", "groups", F.pmod(F.xxhash64("row"), F.lit(shards)).cast("int").alias("shard"))
    for number in range(passes):
        room = total / shards * (1 + SLACK) if number < passes - 1 else float("inf")
        state, wanted = _pass(state, shards, number, room)
        if not wanted:
            break
    placed = rows.select("row", "kept").join(state, "row")
    ordered = dense_positions(placed, [F.col("shard"), F.size("groups") == 0, F.get("groups", F.lit(0)), F.col("row")], "_place")
    shard = F.expr(f"_place * {shards} div {max(total, 1)}")
    return (ordered.select("kept.*", shard.alias("_shard"), "_place")
            .select(*own, F.col("_shard").cast("int").alias("shard"),
                    F.expr(f"_place - (_shard * {total} + {shards - 1}) div {shards}").alias("slot")))


def equal_text_groups(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, size (UTF-8 bytes plus one), text_crc32
    and ``groups``, holding a digest of the text if other rows have the same.
    A null text is equal to other null texts, not to an empty one."""
    rows = cut_lineage(docs.select("doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
                                   F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
                                   F.coalesce(F.unhex(F.md5("text")), F.lit(b"")).alias("digest")))
    repeated = rows.groupBy("digest").agg(F.count("*").alias("n")).filter("n > 1").select("digest", F.array("digest").alias("groups"))
    return rows.join(repeated, "digest", "left").drop("digest")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents of a folder to eight shards of equal row counts,
    equal texts together as far as they fit."""
    dealt = balanced_shards(equal_text_groups(spark.read.parquet(f"{root}/documents.parquet")), 8)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
