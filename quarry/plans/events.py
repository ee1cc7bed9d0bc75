"""Tallies over recorded events ``events(event_id, ts, user_id, event_type, value, props)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.sources.tables import read_table


def match_rate(df: DataFrame, condition: Column, keys: Sequence[str] = ()) -> DataFrame:
    """Rows, rows meeting ``condition`` and their share, overall or per key."""
    grouped = df.groupBy(*keys) if keys else df.groupBy()
    return (grouped.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.coalesce(condition, F.lit(False))).alias("hits"))
            .withColumn("share", F.try_divide(F.col("hits").cast("double"), F.col("rows"))))


def event_purchase_share(spark: SparkSession, root: str) -> DataFrame:
    """Per user: recorded events, purchases among them and the purchase share."""
    events = read_table(spark, root, "events")
    return match_rate(events, F.col("event_type") == "purchase", ["user_id"])


EVENT_PURCHASE_SHARE_SQL = r"""
SELECT user_id, count(*) AS rows, count(*) FILTER (WHERE event_type = 'purchase') AS hits,
       count(*) FILTER (WHERE event_type = 'purchase') / count(*) AS share
FROM events GROUP BY user_id
"""


def sunday_boardings(spark: SparkSession, root: str) -> DataFrame:
    """Bus and rail boardings of all transit systems per Sunday or holiday.

    Rows delivered twice count once; a day without any rail figure has NULL.
    """
    days = read_table(spark, root, "ridership").where(F.col("day_type").isin("U", "u"))
    once = days.select("system", "service_date", "bus", "rail_boardings").distinct()
    return once.groupBy("service_date").agg(
        F.countDistinct("system").alias("systems"), F.sum("bus").alias("bus"), F.sum("rail_boardings").alias("rail"))


SUNDAY_BOARDINGS_SQL = r"""
SELECT service_date, count(DISTINCT system) AS systems, CAST(sum(bus) AS BIGINT) AS bus,
       CAST(sum(rail_boardings) AS BIGINT) AS rail
FROM (SELECT DISTINCT system, service_date, bus, rail_boardings FROM ridership WHERE day_type IN ('U', 'u'))
GROUP BY service_date
"""


def weekday_boardings(df: DataFrame, year: int = 2024) -> DataFrame:
    """Boardings per transit system and weekday (1 for Monday) of one year, and how often buses beat rail.

    Rows delivered twice count once.  Weekdays without any bus figure have no rank.
    """
    start, end = F.make_date(F.lit(year), F.lit(1), F.lit(1)), F.make_date(F.lit(year + 1), F.lit(1), F.lit(1))
    days = df.where((F.col("service_date") >= start) & (F.col("service_date") < end)).dropDuplicates(["system", "service_date"])
    both = F.col("bus").isNotNull() & F.col("rail_boardings").isNotNull()
    totals = days.groupBy("system", (F.weekday("service_date") + 1).alias("weekday")).agg(
        F.sum("bus").alias("bus_total"), F.sum("rail_boardings").alias("rail_total"), F.count_if(both).alias("days_compared"),
        F.count_if(both & (F.col("bus") > F.col("rail_boardings"))).alias("days_bus_ahead"))
    rank = F.rank().over(Window.partitionBy("system").orderBy(F.desc_nulls_last("bus_total")))
    return totals.withColumn("bus_rank", F.when(F.col("bus_total").isNotNull(), rank))


def ridership_weekday_report(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """The weekdays of every transit system, ranked by bus boardings."""
    return weekday_boardings(read_table(spark, root, "ridership"), year)


RIDERSHIP_WEEKDAY_SQL = r"""
WITH d AS (SELECT DISTINCT ON (system, service_date) * FROM ridership WHERE year(service_date) = 2024),
t AS (SELECT system, CAST(isodow(service_date) AS INTEGER) AS weekday, CAST(sum(bus) AS BIGINT) AS bus_total,
             CAST(sum(rail_boardings) AS BIGINT) AS rail_total,
             count(*) FILTER (WHERE bus IS NOT NULL AND rail_boardings IS NOT NULL) AS days_compared,
             count(*) FILTER (WHERE bus > rail_boardings) AS days_bus_ahead
      FROM d GROUP BY ALL)
SELECT *, CASE WHEN bus_total IS NOT NULL THEN CAST(rank() OVER (PARTITION BY system ORDER BY bus_total DESC NULLS LAST) AS INTEGER) END AS bus_rank
FROM t
"""
