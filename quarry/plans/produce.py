"""Retail produce reports over ``produce_sales(sale_date, type, region,
units_sold, average_price)`` and the positional exchange-rate file ``fx_rates``.

Clean rows are parsed once by :func:`clean_sales`; every report is one
aggregate over them.  Fixed pivots (years, chosen regions, the two types) are
written as conditional sums, which need no discovery pass over the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.dates import mdy_parts, parse_mdy
from quarry.functions.money import money_label
from quarry.functions.text import strip_whitespace
from quarry.operators.ranking import top_k
from quarry.operators.tables import pivot_sum
from quarry.sources.tables import read_table

YEARS = (2015, 2016, 2017)
# The four regions of the monthly price table.
CITY_REGIONS = ("Northbay", "Lakeshore", "Ridgefield", "Sunport")
TYPES = ("conventional", "organic")


def sales(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "produce_sales")


def clean_sales(df: DataFrame, years: Sequence[int] = YEARS) -> DataFrame:
    """Rows with a valid ``M/D/YY`` date in ``years`` and non-negative units; adds ``date``."""
    d = parse_mdy(F.col("sale_date"))
    return (df.withColumn("date", d)
            .where(F.col("date").isNotNull() & F.year("date").between(min(years), max(years))
                   & (F.col("units_sold") >= 0)))


def daily_type_totals(df: DataFrame) -> DataFrame:
    """Units sold per sale date and type."""
    return (clean_sales(df).groupBy(F.col("date").alias("sale_date"), "type")
            .agg(F.sum("units_sold").alias("units_sold")))


def produce_daily_type_totals(spark: SparkSession, root: str) -> DataFrame:
    """Total units per sale date and produce type."""
    return daily_type_totals(sales(spark, root))


_CLEAN_SQL = r"""
p AS (SELECT *, regexp_extract(sale_date, '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{2})$', ['m', 'd', 'y']) AS g
      FROM produce_sales WHERE regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')),
q AS (SELECT *, CAST(g.m AS INTEGER) AS mm, CAST(g.d AS INTEGER) AS dd,
             CASE WHEN CAST(g.y AS INTEGER) <= 68 THEN 2000 ELSE 1900 END + CAST(g.y AS INTEGER) AS yy FROM p),
c AS (SELECT *, TRY_CAST(printf('%04d-%02d-%02d', yy, mm, dd) AS DATE) AS dt FROM q
      WHERE mm BETWEEN 1 AND 12),
clean AS (SELECT * FROM c WHERE dt IS NOT NULL AND year(dt) BETWEEN 2015 AND 2017 AND units_sold >= 0)
"""

PRODUCE_DAILY_TYPE_TOTALS_SQL = "WITH " + _CLEAN_SQL + r"""
SELECT dt AS sale_date, type, sum(units_sold) AS units_sold FROM clean GROUP BY ALL
"""


def region_year_leaders(df: DataFrame, k: int = 10) -> DataFrame:
    """Units per region and year for the ``k`` regions with the largest total."""
    clean = clean_sales(df)
    sums = clean.groupBy("region").agg(
        *[F.coalesce(F.sum(F.when(F.year("date") == y, F.col("units_sold"))), F.lit(0.0)).alias(f"units_{y}")
          for y in YEARS],
        F.sum("units_sold").alias("total"))
    ranked = top_k(sums, [F.col("total").desc(), F.col("region").asc()], k)
    return ranked.select("region", *[f"units_{y}" for y in YEARS], "total", F.col("rank").cast("int"))


def produce_region_year_leaders(spark: SparkSession, root: str) -> DataFrame:
    """Yearly units of the ten regions with the largest three-year total."""
    return region_year_leaders(sales(spark, root))


PRODUCE_REGION_YEAR_LEADERS_SQL = "WITH " + _CLEAN_SQL + r""",
s AS (SELECT region, coalesce(sum(units_sold) FILTER (WHERE year(dt) = 2015), 0) AS units_2015,
             coalesce(sum(units_sold) FILTER (WHERE year(dt) = 2016), 0) AS units_2016,
             coalesce(sum(units_sold) FILTER (WHERE year(dt) = 2017), 0) AS units_2017,
             sum(units_sold) AS total FROM clean GROUP BY region)
SELECT *, CAST(row_number() OVER (ORDER BY total DESC, region) AS INTEGER) AS rank
FROM s ORDER BY total DESC, region LIMIT 10
"""


def city_monthly_price(df: DataFrame, regions: Sequence[str] = CITY_REGIONS) -> DataFrame:
    """Month by region table of mean unit price for the chosen regions."""
    clean = clean_sales(df).where(F.col("region").isin(list(regions)))
    return (clean.groupBy(F.trunc("date", "month").alias("month"))
            .agg(*[F.avg(F.when(F.col("region") == r, F.col("average_price"))).alias(r.lower()) for r in regions]))


def produce_city_monthly_price(spark: SparkSession, root: str) -> DataFrame:
    """Monthly mean unit price of the four chosen regions."""
    return city_monthly_price(sales(spark, root))


PRODUCE_CITY_MONTHLY_PRICE_SQL = "WITH " + _CLEAN_SQL + r"""
SELECT CAST(date_trunc('month', dt) AS DATE) AS month,
       avg(average_price) FILTER (WHERE region = 'Northbay') AS northbay,
       avg(average_price) FILTER (WHERE region = 'Lakeshore') AS lakeshore,
       avg(average_price) FILTER (WHERE region = 'Ridgefield') AS ridgefield,
       avg(average_price) FILTER (WHERE region = 'Sunport') AS sunport
FROM clean WHERE region IN ('Northbay', 'Lakeshore', 'Ridgefield', 'Sunport') GROUP BY 1
"""


def leading_region_types(df: DataFrame, k: int = 5) -> DataFrame:
    """Units by type for the ``k`` regions with the most units sold."""
    sums = clean_sales(df).groupBy("region").agg(
        F.sum("units_sold").alias("total"),
        *[F.coalesce(F.sum(F.when(F.col("type") == t, F.col("units_sold"))), F.lit(0.0)).alias(t) for t in TYPES])
    ranked = top_k(sums, [F.col("total").desc(), F.col("region").asc()], k)
    return ranked.select("region", F.col("rank").cast("int"), "total", *TYPES)


def produce_leading_region_types(spark: SparkSession, root: str) -> DataFrame:
    """Units by produce type of the five leading regions."""
    return leading_region_types(sales(spark, root))


PRODUCE_LEADING_REGION_TYPES_SQL = "WITH " + _CLEAN_SQL + r""",
s AS (SELECT region, sum(units_sold) AS total,
             coalesce(sum(units_sold) FILTER (WHERE type = 'conventional'), 0) AS conventional,
             coalesce(sum(units_sold) FILTER (WHERE type = 'organic'), 0) AS organic
      FROM clean GROUP BY region)
SELECT region, CAST(row_number() OVER (ORDER BY total DESC, region) AS INTEGER) AS rank, total, conventional, organic
FROM s ORDER BY total DESC, region LIMIT 5
"""


def region_type_pivot(df: DataFrame, types: Sequence[str] = TYPES) -> DataFrame:
    """Region by produce type table of units sold over the clean rows, with a row total.

    Missing cells are 0; other type spellings are not columns of the table.
    """
    return pivot_sum(clean_sales(df), "region", "type", "units_sold", values=list(types), total=True)


def produce_region_type_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Units sold per region and produce type, with each region's total."""
    return region_type_pivot(sales(spark, root))


PRODUCE_REGION_TYPE_PIVOT_SQL = "WITH " + _CLEAN_SQL + r"""
SELECT region, coalesce(sum(units_sold) FILTER (WHERE type = 'conventional'), 0) AS conventional,
       coalesce(sum(units_sold) FILTER (WHERE type = 'organic'), 0) AS organic,
       coalesce(sum(units_sold) FILTER (WHERE type = 'conventional'), 0)
         + coalesce(sum(units_sold) FILTER (WHERE type = 'organic'), 0) AS total
FROM clean GROUP BY region
"""


def date_validation(df: DataFrame) -> DataFrame:
    """Every distinct sale date text with its row count and what is wrong with it."""
    counted = df.groupBy("sale_date").agg(F.count(F.lit(1)).alias("rows"))
    p = mdy_parts(F.col("sale_date"))
    reason = (F.when(F.col("sale_date").isNull(), "missing")
              .when(~p["well_formed"], "malformed")
              .when(~p["month"].between(1, 12), "bad_month")
              .when(p["date"].isNull(), "bad_day")
              .otherwise("ok"))
    return counted.select("sale_date", "rows", p["month"].alias("month"), p["day"].alias("day"),
                          p["year"].alias("year"), reason.alias("reason"))


def sale_date_validation(spark: SparkSession, root: str) -> DataFrame:
    """Validity of every distinct sale date text."""
    return date_validation(sales(spark, root))


SALE_DATE_VALIDATION_SQL = r"""
WITH s AS (SELECT sale_date, count(*) AS rows FROM produce_sales GROUP BY sale_date),
p AS (SELECT *, coalesce(regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}'), false) AS ok FROM s),
q AS (SELECT *, CASE WHEN ok THEN CAST(split_part(sale_date, '/', 1) AS INTEGER) END AS month,
             CASE WHEN ok THEN CAST(split_part(sale_date, '/', 2) AS INTEGER) END AS day,
             CASE WHEN ok THEN CASE WHEN CAST(split_part(sale_date, '/', 3) AS INTEGER) <= 68 THEN 2000 ELSE 1900 END
                               + CAST(split_part(sale_date, '/', 3) AS INTEGER) END AS year FROM p)
SELECT sale_date, rows, month, day, year,
       CASE WHEN sale_date IS NULL THEN 'missing' WHEN NOT ok THEN 'malformed'
            WHEN month NOT BETWEEN 1 AND 12 THEN 'bad_month'
            WHEN TRY_CAST(printf('%04d-%02d-%02d', year, month, day) AS DATE) IS NULL THEN 'bad_day'
            ELSE 'ok' END AS reason
FROM q
"""


def price_features(df: DataFrame, divisor: float = 0.25) -> DataFrame:
    """Powers, roots, logs, trigonometry, floor division and a money label of the unit price."""
    x = F.col("average_price")
    fd = F.floor(x / F.lit(divisor))
    return df.select(
        "region", "sale_date", "type", "average_price",
        (x * x).alias("squared"),
        F.when(x >= 0, F.sqrt(x)).alias("root"),
        F.when(x > 0, F.ln(x)).alias("ln"),
        F.when(x > 0, F.log10(x)).alias("log10"),
        F.sin(x).alias("sine"),
        F.cos(x).alias("cosine"),
        fd.cast("long").alias("floor_div"),
        (x - F.lit(divisor) * fd).alias("floor_mod"),
        money_label(x).alias("price_label"))


def average_price_features(spark: SparkSession, root: str) -> DataFrame:
    """Numeric features of every produce row's unit price."""
    return price_features(sales(spark, root))


AVERAGE_PRICE_FEATURES_SQL = r"""
SELECT region, sale_date, type, average_price, average_price * average_price AS squared,
       CASE WHEN average_price >= 0 THEN sqrt(average_price) END AS root,
       CASE WHEN average_price > 0 THEN ln(average_price) END AS ln,
       CASE WHEN average_price > 0 THEN log10(average_price) END AS log10,
       sin(average_price) AS sine, cos(average_price) AS cosine,
       CAST(floor(average_price / 0.25) AS BIGINT) AS floor_div,
       average_price - 0.25 * floor(average_price / 0.25) AS floor_mod,
       CASE WHEN average_price IS NULL THEN NULL
            WHEN round(average_price, 2) < 0 THEN '-$' || printf('%.2f', abs(round(average_price, 2)))
            ELSE '$' || printf('%.2f', round(average_price, 2)) END AS price_label
FROM produce_sales
"""


def positional(df: DataFrame, positions: Sequence[int], names: Sequence[str]) -> DataFrame:
    """Columns picked by 0-based position, whatever their names, renamed."""
    cols = df.columns
    return df.select(*[F.col(f"`{cols[p]}`").alias(n) for p, n in zip(positions, names)])


def seasonal_grid(df: DataFrame, date_pos: int = 1, rate_pos: int = 7) -> DataFrame:
    """Mean rate per calendar month and year; holidays and junk values skipped."""
    picked = positional(df, [date_pos, rate_pos], ["rate_date", "rate_text"])
    rate = F.col("_q_t")
    clean = (picked.withColumn("_q_t", strip_whitespace(F.col("rate_text")))
             .select(F.try_to_date(F.col("rate_date"), "yyyy-MM-dd").alias("d"),
                     F.when(rate.rlike("^[+-]?[0-9]+(\\.[0-9]+)?$"), rate.try_cast("double")).alias("rate"))
             .where(F.col("d").isNotNull() & F.col("rate").isNotNull()))
    return (clean.groupBy(F.month("d").alias("month"), F.year("d").alias("year"))
            .agg(F.avg("rate").alias("mean_rate"), F.count(F.lit(1)).alias("n_days")))


def fx_seasonal_grid(spark: SparkSession, root: str) -> DataFrame:
    """Mean Canadian dollar rate per month and year."""
    return seasonal_grid(read_table(spark, root, "fx_rates"))


FX_SEASONAL_GRID_SQL = r"""
WITH r AS (SELECT TRY_CAST(rate_date AS DATE) AS d, regexp_replace(cad_usd, '^\s+|\s+$', '', 'g') AS t FROM fx_rates),
c AS (SELECT d, CAST(t AS DOUBLE) AS rate FROM r WHERE d IS NOT NULL AND regexp_full_match(t, '[+-]?[0-9]+(\.[0-9]+)?'))
SELECT CAST(month(d) AS INTEGER) AS month, CAST(year(d) AS INTEGER) AS year, avg(rate) AS mean_rate, count(*) AS n_days
FROM c GROUP BY ALL
"""
