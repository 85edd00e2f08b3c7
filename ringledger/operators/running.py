"""Running aggregates over each entity's history, safe under heavy skew.

Every history feature is an aggregate over an entity's strictly earlier
rows, so a window by entity gives it in one shuffle.  But one competitor can
take part in a tenth of all bouts, and all their rows would go to one task.  The
history of such a *busy* entity is cut into *chunks* that follow the history
order -- one chunk per event day, undated rows in blocks of stored order after
every dated one -- and the aggregate is assembled from three pieces:

1. inside each ``(entity, chunk)`` a window gives the running values of the
   rows before the current one in the same chunk;
2. a per-chunk aggregate of the same rows;
3. a window over the chunk totals of each busy entity gives what all earlier
   chunks contribute.  An entity has at most one chunk per calendar day
   plus a few blocks of undated rows, so this window stays small even for
   the busiest entity.

Everyone else's history is a single chunk and needs no totals.  Rows are
shuffled as they come, and what is accumulated is computed behind the shuffle.

Sums and counts add up, maxima and minima of history positions combine by
``greatest`` / ``coalesce``.  The result equals the single-window answer
row for row.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Undated rows sort after every dated chunk, in blocks of this many
# consecutive seq values.
UNDATED_BLOCK = 1 << 16
_UNDATED_BASE = 1 << 40
_CARRIED = -(1 << 40)  # chunk of earlier totals, before every day
BUSY = 100_000  # rows from which a history is cut into chunks
NULL_ENTITY = "\u0000"


def history_chunk(date: Column, seq: Column) -> Column:
    """Chunk number that increases along the history order."""
    return F.when(date.isNotNull(), F.datediff(date, F.lit("1900-01-01")).cast("long")) \
        .otherwise(F.lit(_UNDATED_BASE) + F.floor(seq / F.lit(UNDATED_BLOCK)))


def entity_key(entity: str = "entity_id") -> Column:
    """An entity's key in joins and groups: never null."""
    return F.coalesce(F.col(entity), F.lit(NULL_ENTITY))


@dataclass
class RunningSpec:
    """What to accumulate.

    ``sums``: name -> numeric column summed over earlier rows (0 when none).
    ``last_rank``: name -> condition; the history position of the latest
    earlier row meeting it (null when none).
    ``first_rank``: name -> condition; the position of the earliest earlier
    row meeting it (null when none).
    ``mins``: name -> numeric column; its smallest value over earlier rows
    (nulls ignored; null when none).
    """

    sums: dict[str, Column] = field(default_factory=dict)
    last_rank: dict[str, Column] = field(default_factory=dict)
    first_rank: dict[str, Column] = field(default_factory=dict)
    mins: dict[str, Column] = field(default_factory=dict)


def busy_entities(df: DataFrame, entity: str = "entity_id") -> list[str]:
    """Keys of the entities with more than ``BUSY`` rows: one per ``BUSY`` rows at most."""
    counts = df.groupBy(entity_key(entity).alias("_ekey")).agg(F.count(F.lit(1)).alias("_n"))
    return [r[0] for r in counts.where(F.col("_n") > BUSY).select("_ekey").collect()]


def running_before(df: DataFrame, entity: str, date: str, seq: str, tiebreak: str,
                   rs: RunningSpec, rank_name: str = "history_rank", carried: DataFrame | None = None,
                   busy: list[str] | None = None, facts: DataFrame | None = None) -> DataFrame:
    """Add ``rank_name`` (1-based position in the entity's history ordered by
    date with nulls last, then ``seq``, then ``tiebreak``) and, for every
    entry of ``rs``, its value over the strictly earlier rows.

    ``carried`` sums up histories that come before all rows of ``df``: per
    entity (column ``_ekey``) its number of rows ``_n`` and the value of every
    entry of ``rs`` under its name.  ``busy`` lists the :func:`busy_entities` if
    they are known already.  ``facts`` has further columns for all rows of an
    entity, at most one row per ``_ekey``; they are added where its rows meet anyway.
    """
    ek = "_ekey"
    busy = busy_entities(df, entity) if busy is None else busy
    keyed = df.withColumn(ek, entity_key(entity))
    order = [F.col(date).asc_nulls_last(), F.col(seq), F.col(tiebreak)]
    kept = [*df.columns, *[c for c in (facts.columns if facts is not None else []) if c != ek]]
    many = F.col(ek).isin(busy)

    rows = (keyed.where(~many) if busy else keyed).repartition(ek).sortWithinPartitions(ek, *order)
    if facts is not None:
        rows = rows.join(facts.hint("shuffle_hash"), ek, "left")
    local = _within(rows, [ek], order, rs)
    if carried is not None:
        local = local.join(carried.select(
            ek, F.col("_n").alias("_bn"), *[F.col(k).alias(f"_bs_{k}") for k in rs.sums], *[F.col(k).alias(f"_bm_{k}") for k in rs.last_rank],
            *[F.col(k).alias(f"_bf_{k}") for k in rs.first_rank], *[F.col(k).alias(f"_bu_{k}") for k in rs.mins]), ek, "left")
    out = _combined(local, kept, rs, rank_name, carried is not None)
    if not busy:
        return out

    rows = keyed.where(many).withColumn("_chunk", history_chunk(F.col(date), F.col(seq)))
    if facts is not None:
        rows = rows.join(F.broadcast(facts.where(many)), ek, "left")  # one row per busy entity
    part = [ek, "_chunk"]
    local = _within(rows.repartition(*part).sortWithinPartitions(*part, *order), part, order, rs)
    return out.unionByName(_combined(local.join(_earlier_chunks(local, rs, carried.where(many) if carried is not None else None), part), kept, rs, rank_name, True))


def _within(rows: DataFrame, part: list[str], order: list[Column], rs: RunningSpec) -> DataFrame:
    """Position ``_lrn`` and running values inside each part of a history."""
    inner = Window.partitionBy(*part).orderBy(*order)
    before = inner.rowsBetween(Window.unboundedPreceding, -1)
    local = rows.select(
        "*",
        F.row_number().over(inner).alias("_lrn"),
        *[F.coalesce(F.sum(c.cast("long")).over(before), F.lit(0)).alias(f"_ls_{k}") for k, c in rs.sums.items()],
        *[F.min(c).over(before).alias(f"_lu_{k}") for k, c in rs.mins.items()],
    )
    return local.select(
        "*",
        *[F.max(F.when(c, F.col("_lrn"))).over(before).alias(f"_lm_{k}") for k, c in rs.last_rank.items()],
        *[F.min(F.when(c, F.col("_lrn"))).over(before).alias(f"_ln_{k}") for k, c in rs.first_rank.items()],
    )


def _earlier_chunks(local: DataFrame, rs: RunningSpec, carried: DataFrame | None) -> DataFrame:
    """What all earlier chunks of an entity contribute to each of its chunks."""
    ek = "_ekey"
    chunks = local.groupBy(ek, "_chunk").agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.sum(c.cast("long")).alias(f"_t_{k}") for k, c in rs.sums.items()],
        *[F.max(F.when(c, F.col("_lrn"))).alias(f"_tm_{k}") for k, c in rs.last_rank.items()],
        *[F.min(F.when(c, F.col("_lrn"))).alias(f"_tn_{k}") for k, c in rs.first_rank.items()],
        *[F.min(c).alias(f"_tu_{k}") for k, c in rs.mins.items()],
    )
    if carried is not None:
        chunks = chunks.unionByName(carried.select(
            ek, F.lit(_CARRIED).cast("long").alias("_chunk"), "_n", *[F.col(k).alias(f"_t_{k}") for k in rs.sums], *[F.col(k).alias(f"_tm_{k}") for k in rs.last_rank],
            *[F.col(k).alias(f"_tn_{k}") for k in rs.first_rank], *[F.col(k).alias(f"_tu_{k}") for k in rs.mins]))
    outer = Window.partitionBy(ek).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(
        ek, "_chunk", *[f"_tm_{k}" for k in rs.last_rank], *[f"_tn_{k}" for k in rs.first_rank],
        *[F.min(f"_tu_{k}").over(outer).alias(f"_bu_{k}") for k in rs.mins],
        F.coalesce(F.sum("_n").over(outer), F.lit(0)).alias("_bn"),
        *[F.coalesce(F.sum(f"_t_{k}").over(outer), F.lit(0)).alias(f"_bs_{k}") for k in rs.sums],
    )
    return chunks.select(
        ek, "_chunk", "_bn", *[f"_bs_{k}" for k in rs.sums], *[f"_bu_{k}" for k in rs.mins],
        *[F.max(F.col("_bn") + F.col(f"_tm_{k}")).over(outer).alias(f"_bm_{k}")
          for k in rs.last_rank],
        *[F.min(F.col("_bn") + F.col(f"_tn_{k}")).over(outer).alias(f"_bf_{k}")
          for k in rs.first_rank],
    )


def _combined(local: DataFrame, kept: list[str], rs: RunningSpec, rank_name: str, earlier: bool) -> DataFrame:
    """Running values, with what came ``earlier`` than this part of the history added."""
    bn = F.coalesce("_bn", F.lit(0)) if earlier else F.lit(0)
    base = lambda c, none=None: F.coalesce(c, F.lit(none)) if earlier else F.lit(none)
    return local.select(
        *kept,
        (bn + F.col("_lrn")).cast("int").alias(rank_name),
        *[(base(f"_bs_{k}", 0) + F.col(f"_ls_{k}")).alias(k) for k in rs.sums],
        *[F.greatest(base(f"_bm_{k}").cast("long"), bn + F.col(f"_lm_{k}")).cast("int").alias(k) for k in rs.last_rank],
        *[F.coalesce(base(f"_bf_{k}").cast("long"), bn + F.col(f"_ln_{k}")).cast("int").alias(k) for k in rs.first_rank],
        *[(F.least(f"_bu_{k}", f"_lu_{k}") if earlier else F.col(f"_lu_{k}")).alias(k) for k in rs.mins],
    )
