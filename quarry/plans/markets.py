"""Stock correlation networks from ``price_panel(ticker, ts, close)`` and
``sector_members(sector, ticker)``.

The whole job is one lazy plan: chosen sectors -> member tickers -> daily
closes (the largest close of a day) -> period-end prices on a complete
calendar -> returns -> periods every series has -> pairwise correlation ->
weighted, coloured edges and node strengths.  The member list is joined, not
collected, so it can grow with the panel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.graph import spanning_forest
from quarry.operators.timeseries import (
    complete_calendar,
    complete_periods,
    correlation_matrix,
    log_returns_consecutive,
    pair_correlations,
    period_last,
    simple_returns,
)
from quarry.sources.sinks import csv_sink
from quarry.sources.tables import read_table

# The five sectors of the panel.
SECTORS = ("Technology", "Healthcare", "Automotive", "Financials", "Consumer Discretionary")


def panel(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "price_panel")


def members(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "sector_members")


def chosen_tickers(members_df: DataFrame, sectors: Sequence[str] = SECTORS) -> DataFrame:
    """Distinct tickers listed under any of ``sectors`` (exact names)."""
    return members_df.where(F.col("sector").isin(list(sectors))).select("ticker").distinct()


def daily_closes(panel_df: DataFrame, tickers: DataFrame | None = None) -> DataFrame:
    """One non-NULL close per (ticker, day): the largest when a day has several."""
    df = panel_df.where(F.col("close").isNotNull())
    if tickers is not None:
        df = df.join(tickers, "ticker", "left_semi")
    return df.groupBy("ticker", "ts").agg(F.max("close").alias("close"))


def monthly_returns(daily: DataFrame) -> DataFrame:
    """Month-end prices on the panel's full calendar, forward filled, and their returns."""
    prices = complete_calendar(period_last(daily, "ticker", "ts", "close", "month"), "ticker", "month", fill=True)
    return simple_returns(prices, "ticker")


def monthly_matrix(panel_df: DataFrame, members_df: DataFrame, sectors: Sequence[str] = SECTORS,
                   mirror: bool = True) -> DataFrame:
    """Correlation matrix of monthly returns over the months every series has.

    Square, or without ``mirror`` only its upper half and diagonal.
    """
    daily = daily_closes(panel_df, chosen_tickers(members_df, sectors))
    returns = complete_periods(monthly_returns(daily), "ticker")
    m = correlation_matrix(returns, "ticker", keys=daily.select("ticker").distinct(), mirror=mirror)
    return m.select(F.col("a").alias("ticker_a"), F.col("b").alias("ticker_b"), "corr",
                    F.col("n").cast("long").alias("n_months"))


def return_correlation_matrix(spark: SparkSession, root: str, sectors: Sequence[str] = SECTORS) -> DataFrame:
    """Monthly-return correlation of every pair of chosen stocks."""
    return monthly_matrix(panel(spark, root), members(spark, root), sectors)


def _in(values: Sequence[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


_MONTHLY_SQL = r"""
t AS (SELECT DISTINCT ticker FROM sector_members WHERE sector IN (""" + _in(SECTORS) + r""")),
d AS (SELECT ticker, ts, max(close) AS close FROM price_panel
      WHERE close IS NOT NULL AND ticker IN (SELECT ticker FROM t) GROUP BY ALL),
m AS (SELECT ticker, date_trunc('month', ts) AS period, arg_max(close, ts) AS price FROM d GROUP BY ALL),
b AS (SELECT min(period) AS lo, max(period) AS hi FROM m),
cal AS (SELECT k.ticker, CAST(unnest(generate_series(b.lo, b.hi, INTERVAL 1 MONTH)) AS DATE) AS period
        FROM (SELECT DISTINCT ticker FROM m) k, b),
f AS (SELECT cal.ticker, cal.period,
             last_value(m.price IGNORE NULLS) OVER (PARTITION BY cal.ticker ORDER BY cal.period
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price
      FROM cal LEFT JOIN m ON cal.ticker = m.ticker AND cal.period = m.period),
r AS (SELECT ticker, period, price / lag(price) OVER (PARTITION BY ticker ORDER BY period) - 1 AS ret FROM f),
keep AS (SELECT period FROM r WHERE ret IS NOT NULL GROUP BY period
         HAVING count(*) = (SELECT count(DISTINCT ticker) FROM r)),
rr AS (SELECT * FROM r WHERE period IN (SELECT period FROM keep)),
mx AS (SELECT x.ticker AS ticker_a, y.ticker AS ticker_b,
              covar_samp(x.ret, y.ret) / nullif(stddev_samp(x.ret) * stddev_samp(y.ret), 0) AS corr,
              count(*) AS n_months
       FROM rr x JOIN rr y ON x.period = y.period GROUP BY ALL)
"""

RETURN_CORRELATION_MATRIX_SQL = "WITH " + _MONTHLY_SQL + "SELECT ticker_a, ticker_b, corr, n_months FROM mx"


def correlation_edges(matrix: DataFrame, a: str = "ticker_a", b: str = "ticker_b", corr: str = "corr") -> DataFrame:
    """One edge per unordered pair with a defined, non-zero correlation."""
    r = F.col(corr)
    return (matrix.where((F.col(a) < F.col(b)) & r.isNotNull() & (r != 0))
            .select(a, b, F.abs(r).alias("weight"),
                    F.when(r > 0, "red").otherwise("blue").alias("color"),
                    _label(r).alias("label")))


def _label(r):
    """r rounded half to even to 2 places, at least one of them shown ('0.3'); a negative r keeps its sign ('-0.0')."""
    text = F.regexp_replace(F.format_string("%.2f", F.abs(F.bround(r, 2))), "0\\z", "")
    return F.when(r < 0, F.concat(F.lit("-"), text)).otherwise(text)


def network_matrix(spark: SparkSession, root: str, sectors: Sequence[str] = SECTORS, start: str = "2015-01-01",
                   end: str = "2024-01-01", mirror: bool = True) -> DataFrame:
    """Monthly-return correlations of ``start <= day < end``; only these days are read."""
    days = panel(spark, root).where((F.col("ts") >= F.lit(start).cast("date")) & (F.col("ts") < F.lit(end).cast("date")))
    return monthly_matrix(days, members(spark, root), sectors, mirror=mirror)


def monthly_return_network(spark: SparkSession, root: str, sectors: Sequence[str] = SECTORS,
                           start: str = "2015-01-01", end: str = "2024-01-01") -> DataFrame:
    """Weighted, coloured edge list of the monthly-return correlation network of ``start <= day < end``."""
    return correlation_edges(network_matrix(spark, root, sectors, start, end, mirror=False))


def backbone(edges: DataFrame) -> DataFrame:
    """The strongest links that hold a network together: its strongest spanning forest.

    Weights equal to 9 decimals tie; ties go to the link whose names come first.
    """
    order = [-F.round("weight", 9), F.col("ticker_a"), F.col("ticker_b")]
    return spanning_forest(edges.select("ticker_a", "ticker_b", "weight", "color"), order, "ticker_a", "ticker_b")


def return_network_backbone(spark: SparkSession, root: str, sectors: Sequence[str] = SECTORS) -> DataFrame:
    """The monthly-return network of all months, thinned to its strongest spanning forest."""
    return backbone(correlation_edges(monthly_matrix(panel(spark, root), members(spark, root), sectors, mirror=False)))


def node_strength(matrix: DataFrame, scale: float = 50.0) -> DataFrame:
    """``scale`` times the sum of absolute correlations per stock, its own included."""
    return (matrix.groupBy(F.col("ticker_a").alias("ticker"))
            .agg((F.coalesce(F.sum(F.abs("corr")), F.lit(0.0)) * F.lit(scale)).alias("strength")))


def sector_node_strength(spark: SparkSession, root: str, sectors: Sequence[str] = SECTORS) -> DataFrame:
    """Node strength of every chosen stock in the monthly network."""
    return node_strength(return_correlation_matrix(spark, root, sectors))


def write_network(spark: SparkSession, root: str, out: str, sectors: Sequence[str] = SECTORS,
                  start: str = "2015-01-01", end: str = "2024-01-01") -> None:
    """Run the whole network job over ``start <= day < end`` and write the matrix, node strengths and edges as CSV.

    The matrix is written once and read back, so the three outputs share one
    computation of the correlations.
    """
    csv_sink(network_matrix(spark, root, sectors, start, end), f"{out}/matrix")
    matrix = spark.read.option("header", True).schema(
        "ticker_a string, ticker_b string, corr double, n_months long").csv(f"{out}/matrix")
    csv_sink(node_strength(matrix), f"{out}/strength")
    csv_sink(correlation_edges(matrix), f"{out}/edges")


MONTHLY_RETURN_NETWORK_SQL = "WITH " + _MONTHLY_SQL + r"""
SELECT ticker_a, ticker_b, abs(corr) AS weight, CASE WHEN corr > 0 THEN 'red' ELSE 'blue' END AS color,
       CASE WHEN corr < 0 THEN '-' ELSE '' END || regexp_replace(printf('%.2f', abs(round_even(corr, 2))), '0$', '') AS label
FROM mx WHERE ticker_a < ticker_b AND corr IS NOT NULL AND corr <> 0 AND NOT isnan(corr)
"""

SECTOR_NODE_STRENGTH_SQL = "WITH " + _MONTHLY_SQL + r"""
SELECT ticker_a AS ticker, 50 * coalesce(sum(abs(CASE WHEN isnan(corr) THEN NULL ELSE corr END)), 0) AS strength
FROM mx GROUP BY ticker_a
"""


def yearly_log_matrix(panel_df: DataFrame, members_df: DataFrame, sectors: Sequence[str] = SECTORS,
                      mirror: bool = True) -> DataFrame:
    """Correlation matrix of yearly log returns over the years every series has, no filling."""
    daily = daily_closes(panel_df, chosen_tickers(members_df, sectors))
    prices = period_last(daily, "ticker", "ts", "close", "year")
    returns = log_returns_consecutive(prices, "ticker", "year")
    # Series without any return still count: a year is kept only if every series has one.
    series = prices.select("ticker").distinct()
    grid = series.join(returns.select("ticker", "period", "ret"), "ticker", "left")
    kept = complete_periods(grid, "ticker")
    m = correlation_matrix(kept, "ticker", keys=series, mirror=mirror)
    return m.select(F.col("a").alias("ticker_a"), F.col("b").alias("ticker_b"), "corr",
                    F.col("n").cast("long").alias("n_years"))


def yearly_log_network(panel_df: DataFrame, members_df: DataFrame, sectors: Sequence[str] = SECTORS) -> DataFrame:
    """Edges of the yearly log-return matrix: one per pair with a defined, non-zero correlation."""
    r = F.col("corr")
    return (yearly_log_matrix(panel_df, members_df, sectors, mirror=False)
            .where((F.col("ticker_a") < F.col("ticker_b")) & r.isNotNull() & (r != 0))
            .select("ticker_a", "ticker_b", "corr", F.abs(r).alias("weight"),
                    F.when(r > 0, "red").otherwise("blue").alias("color"), "n_years"))


def write_yearly_matrix(spark: SparkSession, root: str, path: str, sectors: Sequence[str] = SECTORS) -> None:
    """Write the square yearly log-return correlation matrix as CSV, one row per ordered pair."""
    csv_sink(yearly_log_matrix(panel(spark, root), members(spark, root), sectors), path)


def yearly_log_return_network(spark: SparkSession, root: str, sectors: Sequence[str] = SECTORS) -> DataFrame:
    """Network of yearly log-return correlations of the chosen stocks."""
    return yearly_log_network(panel(spark, root), members(spark, root), sectors)


YEARLY_LOG_RETURN_NETWORK_SQL = r"""
WITH t AS (SELECT DISTINCT ticker FROM sector_members WHERE sector IN (""" + _in(SECTORS) + r""")),
d AS (SELECT ticker, ts, max(close) AS close FROM price_panel
      WHERE close IS NOT NULL AND ticker IN (SELECT ticker FROM t) GROUP BY ALL),
y AS (SELECT ticker, year(ts) AS yr, arg_max(close, ts) AS price FROM d GROUP BY ALL),
r AS (SELECT a.ticker, a.yr, ln(a.price / p.price) AS ret FROM y a JOIN y p ON a.ticker = p.ticker AND p.yr = a.yr - 1),
keep AS (SELECT yr FROM r WHERE ret IS NOT NULL GROUP BY yr HAVING count(*) = (SELECT count(DISTINCT ticker) FROM y)),
rr AS (SELECT * FROM r WHERE yr IN (SELECT yr FROM keep)),
mx AS (SELECT x.ticker AS ticker_a, y.ticker AS ticker_b,
              covar_samp(x.ret, y.ret) / nullif(stddev_samp(x.ret) * stddev_samp(y.ret), 0) AS corr, count(*) AS n_years
       FROM rr x JOIN rr y ON x.yr = y.yr GROUP BY ALL)
SELECT ticker_a, ticker_b, corr, abs(corr) AS weight, CASE WHEN corr > 0 THEN 'red' ELSE 'blue' END AS color, n_years
FROM mx WHERE ticker_a < ticker_b AND corr IS NOT NULL AND corr <> 0 AND NOT isnan(corr)
"""


def correlation_report(panel_df: DataFrame, members_df: DataFrame, sectors: Sequence[str] = SECTORS) -> DataFrame:
    """The monthly and the yearly correlation matrix of the same series, stacked."""
    monthly = monthly_matrix(panel_df, members_df, sectors).withColumnRenamed("n_months", "n_periods")
    yearly = yearly_log_matrix(panel_df, members_df, sectors).withColumnRenamed("n_years", "n_periods")
    columns = ["ticker_a", "ticker_b", "corr", "n_periods"]
    return monthly.select(F.lit("monthly").alias("period"), *columns).unionByName(yearly.select(F.lit("yearly").alias("period"), *columns))


def write_correlation_report(spark: SparkSession, root: str, out: str, sectors: Sequence[str] = SECTORS) -> None:
    """Write both matrices as CSV, each in a folder of its own."""
    report = correlation_report(panel(spark, root), members(spark, root), sectors)
    for period in ("monthly", "yearly"):
        csv_sink(report.where(F.col("period") == period).drop("period"), f"{out}/{period}")


def stock_correlation_report(spark: SparkSession, root: str, sectors: Sequence[str] = SECTORS) -> DataFrame:
    """Monthly and yearly return correlations of every pair of chosen stocks."""
    return correlation_report(panel(spark, root), members(spark, root), sectors)


STOCK_CORRELATION_REPORT_SQL = "WITH " + _MONTHLY_SQL + r""",
y AS (SELECT ticker, year(ts) AS yr, arg_max(close, ts) AS price FROM d GROUP BY ALL),
yr AS (SELECT a.ticker, a.yr, ln(a.price / p.price) AS ret FROM y a JOIN y p ON a.ticker = p.ticker AND p.yr = a.yr - 1),
ykeep AS (SELECT yr FROM yr WHERE ret IS NOT NULL GROUP BY yr HAVING count(*) = (SELECT count(DISTINCT ticker) FROM y)),
yrr AS (SELECT * FROM yr WHERE yr IN (SELECT yr FROM ykeep)),
ymx AS (SELECT a.ticker AS ticker_a, b.ticker AS ticker_b,
               covar_samp(a.ret, b.ret) / nullif(stddev_samp(a.ret) * stddev_samp(b.ret), 0) AS corr, count(*) AS n
        FROM yrr a JOIN yrr b ON a.yr = b.yr GROUP BY ALL),
k AS (SELECT a.ticker AS ticker_a, b.ticker AS ticker_b FROM (SELECT DISTINCT ticker FROM d) a, (SELECT DISTINCT ticker FROM d) b)
SELECT 'monthly' AS period, ticker_a, ticker_b, corr, coalesce(n_months, 0) AS n_periods FROM k LEFT JOIN mx USING (ticker_a, ticker_b)
UNION ALL SELECT 'yearly', ticker_a, ticker_b, corr, coalesce(n, 0) FROM k LEFT JOIN ymx USING (ticker_a, ticker_b)
"""


def sector_pairs(members_df: DataFrame, series: DataFrame) -> DataFrame:
    """``(group, a, b)``: distinct pairs a < b of priced tickers within each sector."""
    m = members_df.select("sector", "ticker").distinct().join(series, "ticker", "left_semi")
    a = m.select(F.col("sector").alias("group"), F.col("ticker").alias("a"))
    b = m.select(F.col("sector").alias("group"), F.col("ticker").alias("b"))
    return a.join(b, "group").where(F.col("a") < F.col("b"))


def within_sector(panel_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Monthly-return correlation of stock pairs within each sector, over shared months."""
    daily = daily_closes(panel_df)
    returns = monthly_returns(daily)
    pairs = sector_pairs(members_df, daily.select("ticker").distinct())
    out = pair_correlations(pairs, returns, "ticker")
    return out.select(F.col("group").alias("sector"), F.col("a").alias("ticker_a"),
                      F.col("b").alias("ticker_b"), "corr", F.col("n").alias("n_months"))


def within_sector_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Pairwise monthly-return correlation of stocks within the same sector."""
    return within_sector(panel(spark, root), members(spark, root))


WITHIN_SECTOR_CORRELATION_SQL = r"""
WITH d AS (SELECT ticker, ts, max(close) AS close FROM price_panel WHERE close IS NOT NULL GROUP BY ALL),
m AS (SELECT ticker, date_trunc('month', ts) AS period, arg_max(close, ts) AS price FROM d GROUP BY ALL),
b AS (SELECT min(period) AS lo, max(period) AS hi FROM m),
cal AS (SELECT k.ticker, CAST(unnest(generate_series(b.lo, b.hi, INTERVAL 1 MONTH)) AS DATE) AS period
        FROM (SELECT DISTINCT ticker FROM m) k, b),
f AS (SELECT cal.ticker, cal.period,
             last_value(m.price IGNORE NULLS) OVER (PARTITION BY cal.ticker ORDER BY cal.period
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS price
      FROM cal LEFT JOIN m ON cal.ticker = m.ticker AND cal.period = m.period),
r AS (SELECT ticker, period, price / lag(price) OVER (PARTITION BY ticker ORDER BY period) - 1 AS ret FROM f),
mem AS (SELECT DISTINCT sector, ticker FROM sector_members WHERE ticker IN (SELECT ticker FROM d)),
p AS (SELECT x.sector, x.ticker AS ticker_a, y.ticker AS ticker_b FROM mem x JOIN mem y
      ON x.sector = y.sector AND x.ticker < y.ticker),
s AS (SELECT p.sector, p.ticker_a, p.ticker_b,
             covar_samp(ra.ret, rb.ret) / nullif(stddev_samp(ra.ret) * stddev_samp(rb.ret), 0) AS corr,
             count(*) AS n
      FROM p JOIN r ra ON ra.ticker = p.ticker_a JOIN r rb ON rb.ticker = p.ticker_b AND rb.period = ra.period
      WHERE ra.ret IS NOT NULL AND rb.ret IS NOT NULL GROUP BY ALL)
SELECT p.sector, p.ticker_a, p.ticker_b, s.corr, coalesce(s.n, 0) AS n_months
FROM p LEFT JOIN s USING (sector, ticker_a, ticker_b)
"""


def price_window(panel_df: DataFrame, tickers: Sequence[str], start: str, end: str) -> DataFrame:
    """Distinct stored prices of ``tickers`` with ``start <= ts < end``; filters reach the scan."""
    return (panel_df.where(F.col("ticker").isin(list(tickers)) & (F.col("ts") >= F.lit(start).cast("date"))
                           & (F.col("ts") < F.lit(end).cast("date")) & F.col("close").isNotNull())
            .select("ticker", "ts", "close").distinct())


def price_window_scan(spark: SparkSession, root: str, tickers: Sequence[str] | None = None,
                      start: str = "2018-01-01", end: str = "2021-01-01") -> DataFrame:
    """Stored daily prices of chosen stocks in ``[start, end)``.

    Without a ticker list every member of the five sectors is chosen; the list
    is joined as a (small) semi-join rather than collected.
    """
    p = panel(spark, root)
    if tickers is not None:
        return price_window(p, tickers, start, end)
    window = (p.where((F.col("ts") >= F.lit(start).cast("date")) & (F.col("ts") < F.lit(end).cast("date"))
                      & F.col("close").isNotNull())
              .join(chosen_tickers(members(spark, root)), "ticker", "left_semi"))
    return window.select("ticker", "ts", "close").distinct()


PRICE_WINDOW_SCAN_SQL = r"""
SELECT DISTINCT ticker, ts, close FROM price_panel
WHERE ts >= DATE '2018-01-01' AND ts < DATE '2021-01-01' AND close IS NOT NULL
  AND ticker IN (SELECT ticker FROM sector_members WHERE sector IN (""" + _in(SECTORS) + r"""))
"""
