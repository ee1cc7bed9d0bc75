"""Ranks and positions without funnelling rows through one task.

A window with no ``partitionBy`` puts every row in a single task.  Instead the
rows are range-partitioned by the sort key (``orderBy``), each partition numbers
its own rows with ``monotonically_increasing_id`` (which carries the partition
index in its upper bits), and a table with one row per partition - bounded by
the partition count, so safe to broadcast - gives each partition the number of
rows before it.  The sort key must order rows totally, or tied rows must be
interchangeable in the output, because the relative order of exact ties is not
fixed.  The numbered rows are checkpointed, so the partition sizes and the
ranks come from the same materialised partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import checkpointed
from quarry.stored import stored

_ID = "_q_rank_id"
_PART = "_q_rank_part"
_OFFSET = "_q_rank_offset"
_COUNT = "_q_rank_count"
_SUM = "_q_rank_sum"


def _in_order(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """The rows range-partitioned by ``order``, with their partition and a growing id.

    They are read twice (partition totals, then the rows) and must be the same
    rows in the same partitions both times, so they are checkpointed once;
    recomputing the range partitioning could move rows.
    """
    return checkpointed(df.orderBy(*order).withColumn(_ID, F.monotonically_increasing_id())
                        .withColumn(_PART, F.shiftright(F.col(_ID), 33)))


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row in ``order``, gap-free."""
    ordered = _in_order(df, order)
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ordered.groupBy(_PART).agg(F.count(F.lit(1)).alias(_COUNT))
               .select(_PART, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET)))
    ranked = ordered.join(F.broadcast(offsets), _PART)
    local = F.col(_ID) - F.shiftleft(F.col(_PART), 33)
    return (ranked.withColumn(rank_col, (local + F.col(_OFFSET) + 1).cast("long"))
            .drop(_ID, _PART, _OFFSET))


def running_total(df: DataFrame, order: Sequence[Column], value: str, total_col: str = "running_total",
                  rank_col: str = "rank") -> DataFrame:
    """Add each row's position in ``order`` and the sum of ``value`` up to and including it.

    Rows are summed within their range partition, in a window per partition, and
    the total of the partitions before it is added.  NULL values add nothing.
    ``order`` must be total: tied rows may come in any order.
    """
    ordered = _in_order(df, order)
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ordered.groupBy(_PART).agg(F.count(F.lit(1)).alias(_COUNT), F.sum(value).alias(_SUM))
               .select(_PART, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)).alias(_OFFSET), F.sum(_SUM).over(before).alias(_SUM)))
    within = Window.partitionBy(_PART).orderBy(_ID).rowsBetween(Window.unboundedPreceding, 0)
    local = F.col(_ID) - F.shiftleft(F.col(_PART), 33)
    zero = F.lit(0).cast(df.schema[value].dataType)
    return (ordered.withColumn(total_col, F.coalesce(F.sum(value).over(within), zero)).join(F.broadcast(offsets), _PART)
            .withColumn(total_col, F.col(total_col) + F.coalesce(_SUM, zero))
            .withColumn(rank_col, (local + F.col(_OFFSET) + 1).cast("long")).drop(_ID, _PART, _OFFSET, _SUM))


def rank_within_groups(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                       rank_col: str = "rank") -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row within its group.

    Works for groups of any size: one hot group is spread over many range
    partitions instead of landing in one window task.  A group's rank is its
    global position minus the global position of its first row; the per-group
    minimum is a partial (map-side) aggregate, stored and joined back, by
    broadcast if its size in bytes allows.
    """
    tmp = "_q_group_pos"
    first = "_q_group_first"
    ranked = global_rank(df, [F.col(g).asc_nulls_first() for g in groups] + list(order), tmp)
    firsts = ranked.groupBy(*groups).agg(F.min(tmp).alias(first))
    keys = [f"_q_k{i}" for i in range(len(groups))]
    firsts = firsts.select(*[F.col(g).alias(k) for g, k in zip(groups, keys)], first)
    firsts = stored(firsts)
    cond = [ranked[g].eqNullSafe(firsts[k]) for g, k in zip(groups, keys)]
    joined = ranked.join(firsts, cond, "inner")
    return (joined.withColumn(rank_col, (F.col(tmp) - F.col(first) + 1).cast("long"))
            .drop(tmp, first, *keys))


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group by ``order`` and number them.

    ``row_number() <= k`` is planned with a group limit on both sides of the
    exchange, so a hot group ships at most ``k`` rows per map task.
    """
    w = Window.partitionBy(*groups).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows overall, numbered 1..k (a take-ordered plan)."""
    head = df.orderBy(*order).limit(k)
    # The window runs over at most k rows after the limit.
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
