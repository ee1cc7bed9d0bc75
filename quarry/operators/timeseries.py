"""Long-form time series ``(key, period, value)``: resampling, returns and correlation.

Series stay long (one row per key and period); nothing is pivoted into one
column per key, so the number of series is not limited by the width of a row.
Windows are partitioned by series key, and each series holds one row per
period, so a window task holds one series' calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STEP = {"month": "1 month", "year": "1 year"}


def period_last(daily: DataFrame, key: str, ts: str, value: str, grain: str = "month") -> DataFrame:
    """``(key, period, price)``: the value of the latest day with one in each period.

    ``period`` is the first day of the month or year.
    """
    return (daily.where(F.col(value).isNotNull())
            .groupBy(key, F.trunc(ts, grain).alias("period"))
            .agg(F.max_by(value, ts).alias("price")))


def complete_calendar(prices: DataFrame, key: str, grain: str = "month", fill: bool = True) -> DataFrame:
    """Every series on every period from the first to the last period of the panel.

    Missing prices become NULL, or with ``fill`` the series' latest earlier price.
    The calendar bounds are one aggregate row, broadcast to the series.
    """
    bounds = prices.agg(F.min("period").alias("_q_lo"), F.max("period").alias("_q_hi"))
    keys = prices.select(key).distinct()
    # bounds is a single row.
    grid = (keys.crossJoin(F.broadcast(bounds))
            .select(key, F.explode(F.sequence("_q_lo", "_q_hi", F.expr(f"INTERVAL {STEP[grain]}"))).alias("period")))
    full = grid.join(prices, [key, "period"], "left")
    if fill:
        w = Window.partitionBy(key).orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
        full = full.withColumn("price", F.last("price", ignorenulls=True).over(w))
    return full


def simple_returns(prices: DataFrame, key: str) -> DataFrame:
    """``ret = price / previous price - 1`` per series, previous period on the calendar."""
    w = Window.partitionBy(key).orderBy("period")
    return prices.withColumn("ret", F.try_divide(F.col("price"), F.lag("price").over(w)) - F.lit(1.0))


def log_returns_consecutive(prices: DataFrame, key: str, grain: str = "year") -> DataFrame:
    """``ret = ln(price / price of the period just before)``; NULL when that period is missing."""
    prev = prices.select(key, F.add_months("period", 12 if grain == "year" else 1).alias("period"),
                         F.col("price").alias("_q_prev"))
    joined = prices.join(prev, [key, "period"], "left")
    return joined.withColumn("ret", F.ln(F.try_divide(F.col("price"), F.col("_q_prev")))).drop("_q_prev")


def complete_periods(returns: DataFrame, key: str, value: str = "ret") -> DataFrame:
    """Keep only periods in which every series has a non-NULL value."""
    n_keys = returns.agg(F.countDistinct(key).alias("_q_n"))
    full = (returns.where(F.col(value).isNotNull()).groupBy("period")
            .agg(F.count(F.lit(1)).alias("_q_c"))
            .crossJoin(F.broadcast(n_keys))
            .where(F.col("_q_c") == F.col("_q_n")).select("period"))
    return returns.join(full, "period", "left_semi")


def _pair_stats(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy("a", "b").agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y")).alias("corr"))


def default_blocks(spark) -> int:
    """Key blocks for the pairing join: one per eight shuffle partitions, 1 to 64."""
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(1, min(64, partitions // 8))


def correlation_matrix(values: DataFrame, key: str, value: str = "ret", blocks: int | None = None,
                       keys: DataFrame | None = None, mirror: bool = True) -> DataFrame:
    """``(a, b, corr, n)`` for every ordered pair of keys, the diagonal included.

    Pearson correlation over the periods where both series have a value; NULL
    when undefined (under two periods or zero variance).  Pairs with ``a <= b``
    are computed once and mirrored.  To keep one period's many pairs out of a
    single task, the left side is split into ``blocks`` hash blocks of keys and
    the right side is replicated to every block, so the join runs on
    (period, block).  By default the block count follows the session's
    shuffle partitions.

    ``keys`` (one column) lists series that belong in the matrix even if they
    have no value; pairs without a common period get NULL and 0.  Without
    ``mirror`` only the pairs with ``a <= b`` are returned.
    """
    if blocks is None:
        blocks = default_blocks(values.sparkSession)
    base = values.where(F.col(value).isNotNull()).select(F.col(key).alias("k"), "period", F.col(value).alias("v"))
    left = base.select(F.col("k").alias("a"), "period", F.col("v").alias("x"),
                       F.pmod(F.xxhash64("k"), F.lit(blocks)).alias("_q_blk"))
    right = base.select(F.col("k").alias("b"), "period", F.col("v").alias("y"),
                        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("_q_blk"))
    pairs = left.join(right, ["period", "_q_blk"]).where(F.col("a") <= F.col("b"))
    upper = _pair_stats(pairs)
    if keys is not None:
        a, b = keys.toDF("a"), keys.toDF("b")
        upper = (a.join(b, F.col("a") <= F.col("b")).join(upper, ["a", "b"], "left")
                 .select("a", "b", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "corr"))
    if not mirror:
        return upper
    lower = upper.where(F.col("a") < F.col("b")).select(F.col("b").alias("a"), F.col("a").alias("b"), "n", "corr")
    return upper.unionByName(lower)


def pair_correlations(pairs: DataFrame, values: DataFrame, key: str, value: str = "ret") -> DataFrame:
    """Correlation of chosen pairs ``(group, a, b)`` over the periods both have values."""
    base = values.where(F.col(value).isNotNull()).select(F.col(key).alias("k"), "period", F.col(value).alias("v"))
    xa = base.select(F.col("k").alias("a"), "period", F.col("v").alias("x"))
    yb = base.select(F.col("k").alias("b"), "period", F.col("v").alias("y"))
    joined = pairs.join(xa, "a").join(yb, ["b", "period"])
    stats = joined.groupBy("group", "a", "b").agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y")).alias("corr"))
    return (pairs.join(stats, ["group", "a", "b"], "left")
            .select("group", "a", "b", "corr", F.coalesce("n", F.lit(0)).cast("long").alias("n")))
