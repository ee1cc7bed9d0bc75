"""Station reports over ``weather_daily(station, obs_date, tmax, tmin, prcp, rh)``.

Most reports count every row (repeated and corrected days included).  Those
that walk a station's days in order first reduce to one value per station and
day; their windows are partitioned by station (or station and year), so a
window task holds at most one station's calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators.joins import join_summary
from quarry.sources.tables import read_table

# Coefficients of the nine-term heat-index regression (temperature in F,
# relative humidity in %): constant, T, R, T*R, T^2, R^2, T^2*R, T*R^2, T^2*R^2.
HEAT_INDEX_COEFFICIENTS = (-42.379, 2.04901523, 10.14333127, -0.22475541, -0.00683783,
                           -0.05481717, 0.00122874, 0.00085282, -0.00000199)


def readings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "weather_daily")


def october_means(df: DataFrame, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Mean October maximum temperature per station and year."""
    kept = df.where(F.col("tmax").isNotNull())
    if first_year is not None:
        kept = kept.where(F.col("obs_date") >= F.make_date(F.lit(first_year), F.lit(10), F.lit(1)))
    if last_year is not None:
        kept = kept.where(F.col("obs_date") < F.make_date(F.lit(last_year), F.lit(11), F.lit(1)))
    kept = kept.where(F.month("obs_date") == 10)
    return (kept.groupBy("station", F.year("obs_date").alias("year"))
            .agg(F.avg("tmax").alias("october_mean_tmax"), F.count(F.lit(1)).alias("n_rows")))


def station_october_mean(spark: SparkSession, root: str) -> DataFrame:
    """October mean of daily maximum temperature per station and year."""
    return october_means(readings(spark, root))


STATION_OCTOBER_MEAN_SQL = r"""
SELECT station, CAST(year(obs_date) AS INTEGER) AS year, avg(tmax) AS october_mean_tmax, count(*) AS n_rows
FROM weather_daily WHERE month(obs_date) = 10 AND tmax IS NOT NULL GROUP BY ALL
"""


def month_series(df: DataFrame, stations: Sequence[str] | None = None, year: int = 2024, month: int = 9) -> DataFrame:
    """Daily maximum temperatures of the listed stations (all when None) in one month, stacked."""
    start = F.make_date(F.lit(year), F.lit(month), F.lit(1))
    kept = df.where((F.col("obs_date") >= start) & (F.col("obs_date") < F.add_months(start, 1))
                    & F.col("tmax").isNotNull())
    if stations is not None:
        kept = kept.where(F.col("station").isin(list(stations)))
    return kept.select("station", "obs_date", "tmax")


def station_month_series(spark: SparkSession, root: str, stations: Sequence[str] | None = None,
                         year: int = 2024, month: int = 9) -> DataFrame:
    """Daily maxima of the chosen stations in September 2024 (by default)."""
    return month_series(readings(spark, root), stations, year, month)


STATION_MONTH_SERIES_SQL = r"""
SELECT station, obs_date, tmax FROM weather_daily
WHERE obs_date >= DATE '2024-09-01' AND obs_date < DATE '2024-10-01' AND tmax IS NOT NULL
"""


def tmax_summary(df: DataFrame) -> DataFrame:
    """Count, sum, mean, exact median, population deviation, min and max per station.

    The exact median keeps one counter per distinct value of the group, which
    stays small for temperatures.
    """
    return (df.where(F.col("tmax").isNotNull()).groupBy("station")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("tmax").alias("sum"), F.avg("tmax").alias("mean"),
                 F.median("tmax").alias("median"), F.stddev_pop("tmax").alias("stddev_pop"),
                 F.min("tmax").alias("min"), F.max("tmax").alias("max")))


def station_tmax_summary(spark: SparkSession, root: str) -> DataFrame:
    """Summary statistics of daily maximum temperature per station."""
    return tmax_summary(readings(spark, root))


STATION_TMAX_SUMMARY_SQL = r"""
SELECT station, count(*) AS n, sum(tmax) AS sum, avg(tmax) AS mean, median(tmax) AS median,
       stddev_pop(tmax) AS stddev_pop, min(tmax) AS min, max(tmax) AS max
FROM weather_daily WHERE tmax IS NOT NULL GROUP BY station
"""


def tmax_histogram(df: DataFrame, n_bins: int = 10) -> DataFrame:
    """Equal-width histogram per station; the maximum falls in the last bin, empty bins kept."""
    vals = df.where(F.col("tmax").isNotNull()).select("station", "tmax")
    bounds = (vals.groupBy("station").agg(F.min("tmax").alias("_q_min"), F.max("tmax").alias("_q_max"))
              .select("station",
                      F.when(F.col("_q_min") == F.col("_q_max"), F.col("_q_min") - 0.5).otherwise(F.col("_q_min")).alias("lo"),
                      F.when(F.col("_q_min") == F.col("_q_max"), F.col("_q_max") + 0.5).otherwise(F.col("_q_max")).alias("hi"))
              .withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(n_bins)))
    binned = (join_summary(vals, bounds, "station")
              .select("station", F.least(F.lit(n_bins), F.floor((F.col("tmax") - F.col("lo")) / F.col("w")) + 1)
                      .cast("int").alias("bin")))
    counts = binned.groupBy("station", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select("station", "lo", "w", F.explode(F.sequence(F.lit(1), F.lit(n_bins))).alias("bin"))
    return (grid.join(counts, ["station", "bin"], "left")
            .select("station", "bin", (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
                    (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
                    F.coalesce("count", F.lit(0)).cast("long").alias("count")))


def station_tmax_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Ten-bin histogram of daily maximum temperature per station."""
    return tmax_histogram(readings(spark, root), 10)


STATION_TMAX_HISTOGRAM_SQL = r"""
WITH v AS (SELECT station, tmax FROM weather_daily WHERE tmax IS NOT NULL),
b AS (SELECT station, CASE WHEN min(tmax) = max(tmax) THEN min(tmax) - 0.5 ELSE min(tmax) END AS lo,
             CASE WHEN min(tmax) = max(tmax) THEN max(tmax) + 0.5 ELSE max(tmax) END AS hi FROM v GROUP BY station),
w AS (SELECT *, (hi - lo) / 10 AS w FROM b),
c AS (SELECT v.station, CAST(least(10, floor((tmax - lo) / w) + 1) AS INTEGER) AS bin, count(*) AS n
      FROM v JOIN w USING (station) GROUP BY ALL),
g AS (SELECT station, lo, w, CAST(unnest(range(1, 11)) AS INTEGER) AS bin FROM w)
SELECT g.station, g.bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper, coalesce(c.n, 0) AS count
FROM g LEFT JOIN c ON g.station = c.station AND g.bin = c.bin
"""


def hottest_days(df: DataFrame) -> DataFrame:
    """The row with the largest maximum temperature per station, earliest date on ties."""
    best = (df.where(F.col("tmax").isNotNull()).groupBy("station")
            .agg(F.min(F.struct((-F.col("tmax")).alias("neg"), F.col("obs_date").alias("d"))).alias("_q_b")))
    return best.select("station", F.col("_q_b.d").alias("obs_date"), (-F.col("_q_b.neg")).alias("tmax"))


def hottest_day_per_station(spark: SparkSession, root: str) -> DataFrame:
    """Hottest recorded day of each station."""
    return hottest_days(readings(spark, root))


HOTTEST_DAY_SQL = r"""
SELECT station, arg_min(obs_date, (-tmax, obs_date)) AS obs_date, max(tmax) AS tmax
FROM weather_daily WHERE tmax IS NOT NULL GROUP BY station
"""


def modal_tmax(df: DataFrame) -> DataFrame:
    """Most frequent maximum temperature per station; ties to the value seen first, then smaller."""
    per_value = (df.where(F.col("tmax").isNotNull()).groupBy("station", "tmax")
                 .agg(F.count(F.lit(1)).alias("n"), F.min("obs_date").alias("first")))
    best = per_value.groupBy("station").agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("first"), F.col("tmax"))).alias("_q_b"))
    return best.select("station", F.col("_q_b.tmax").alias("mode_tmax"), (-F.col("_q_b.neg")).alias("mode_count"))


def modal_tmax_per_station(spark: SparkSession, root: str) -> DataFrame:
    """Modal daily maximum temperature of each station."""
    return modal_tmax(readings(spark, root))


MODAL_TMAX_SQL = r"""
WITH c AS (SELECT station, tmax, count(*) AS n, min(obs_date) AS first FROM weather_daily
           WHERE tmax IS NOT NULL GROUP BY ALL)
SELECT station, arg_min(tmax, (-n, first, tmax)) AS mode_tmax, max(n) AS mode_count FROM c GROUP BY station
"""


def cumulative_precip(df: DataFrame) -> DataFrame:
    """Daily precipitation per station and day with its running year-to-date sum."""
    daily = (df.groupBy("station", "obs_date")
             .agg(F.coalesce(F.sum("prcp"), F.lit(0.0)).alias("daily_prcp")))
    w = (Window.partitionBy("station", F.year("obs_date")).orderBy("obs_date")
         .rowsBetween(Window.unboundedPreceding, 0))
    return daily.withColumn("running_prcp", F.sum("daily_prcp").over(w))


def cumulative_station_precip(spark: SparkSession, root: str) -> DataFrame:
    """Running year-to-date precipitation per station and day."""
    return cumulative_precip(readings(spark, root))


CUMULATIVE_PRECIP_SQL = r"""
WITH d AS (SELECT station, obs_date, coalesce(sum(prcp), 0) AS daily_prcp FROM weather_daily GROUP BY ALL)
SELECT station, obs_date, daily_prcp,
       sum(daily_prcp) OVER (PARTITION BY station, year(obs_date) ORDER BY obs_date
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_prcp
FROM d
"""


def day_values(df: DataFrame) -> DataFrame:
    """One value per station and day: the largest non-NULL maximum temperature."""
    return (df.where(F.col("tmax").isNotNull()).groupBy("station", "obs_date")
            .agg(F.max("tmax").alias("y")))


def longest_equal_run(df: DataFrame) -> DataFrame:
    """Longest run of consecutive recorded days with an equal value, earliest on ties."""
    days = day_values(df)
    w = Window.partitionBy("station").orderBy("obs_date")
    changed = F.coalesce(F.col("y") != F.lag("y").over(w), F.lit(True)).cast("int")
    runs = (days.withColumn("_q_chg", changed)
            .withColumn("_q_run", F.sum("_q_chg").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    spans = runs.groupBy("station", "_q_run").agg(
        F.first("y").alias("run_value"), F.min("obs_date").alias("start_date"),
        F.max("obs_date").alias("end_date"), F.count(F.lit(1)).alias("run_length"))
    best = spans.groupBy("station").agg(F.min(F.struct(
        (-F.col("run_length")).alias("neg"), "start_date", "end_date", "run_value")).alias("_q_b"))
    return best.select("station", F.col("_q_b.run_value").alias("run_value"),
                       F.col("_q_b.start_date").alias("start_date"), F.col("_q_b.end_date").alias("end_date"),
                       (-F.col("_q_b.neg")).alias("run_length"))


def longest_equal_tmax_run(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of days with the same maximum temperature per station."""
    return longest_equal_run(readings(spark, root))


LONGEST_EQUAL_RUN_SQL = r"""
WITH d AS (SELECT station, obs_date, max(tmax) AS y FROM weather_daily WHERE tmax IS NOT NULL GROUP BY ALL),
c AS (SELECT *, CASE WHEN y = lag(y) OVER (PARTITION BY station ORDER BY obs_date) THEN 0 ELSE 1 END AS chg FROM d),
r AS (SELECT *, sum(chg) OVER (PARTITION BY station ORDER BY obs_date ROWS UNBOUNDED PRECEDING) AS run FROM c),
s AS (SELECT station, run, min(y) AS run_value, min(obs_date) AS start_date, max(obs_date) AS end_date,
             count(*) AS run_length FROM r GROUP BY ALL)
SELECT station, arg_min(run_value, (-run_length, start_date)) AS run_value,
       arg_min(start_date, (-run_length, start_date)) AS start_date,
       arg_min(end_date, (-run_length, start_date)) AS end_date, max(run_length) AS run_length
FROM s GROUP BY station
"""


def tmax_area(df: DataFrame) -> DataFrame:
    """Left-rectangle and trapezoid area under the day values per station and year."""
    days = day_values(df).withColumn("year", F.year("obs_date"))
    x = F.datediff(F.col("obs_date"), F.make_date(F.col("year"), F.lit(1), F.lit(1)))
    w = Window.partitionBy("station", "year").orderBy("obs_date")
    steps = (days.withColumn("x", x)
             .withColumn("_q_dx", F.lead("x").over(w) - F.col("x"))
             .withColumn("_q_yn", F.lead("y").over(w)))
    return (steps.groupBy("station", "year")
            .agg(F.count(F.lit(1)).alias("n_days"),
                 F.coalesce(F.sum(F.col("y") * F.col("_q_dx")), F.lit(0.0)).alias("left_area"),
                 F.coalesce(F.sum((F.col("y") + F.col("_q_yn")) / 2 * F.col("_q_dx")), F.lit(0.0))
                 .alias("trapezoid_area"))
            .withColumn("year", F.col("year").cast("int")))


def station_tmax_area(spark: SparkSession, root: str) -> DataFrame:
    """Area under the daily maximum temperature curve per station and year."""
    return tmax_area(readings(spark, root))


STATION_TMAX_AREA_SQL = r"""
WITH d AS (SELECT station, obs_date, max(tmax) AS y, year(obs_date) AS yr FROM weather_daily
           WHERE tmax IS NOT NULL GROUP BY ALL),
s AS (SELECT *, date_diff('day', make_date(yr, 1, 1), obs_date) AS x FROM d),
n AS (SELECT *, lead(x) OVER w - x AS dx, lead(y) OVER w AS yn FROM s
      WINDOW w AS (PARTITION BY station, yr ORDER BY obs_date))
SELECT station, CAST(yr AS INTEGER) AS year, count(*) AS n_days, coalesce(sum(y * dx), 0) AS left_area,
       coalesce(sum((y + yn) / 2 * dx), 0) AS trapezoid_area
FROM n GROUP BY ALL
"""


def heat_index(t, r):
    """The nine-term heat index of temperature ``t`` (F) and relative humidity ``r`` (%)."""
    c = HEAT_INDEX_COEFFICIENTS
    return (F.lit(c[0]) + c[1] * t + c[2] * r + c[3] * t * r + c[4] * t * t + c[5] * r * r
            + c[6] * t * t * r + c[7] * t * r * r + c[8] * t * t * r * r)


def heat_indices(df: DataFrame) -> DataFrame:
    """Heat index of every reading."""
    return df.select("station", "obs_date", "tmax", "rh", heat_index(F.col("tmax"), F.col("rh")).alias("heat_index"))


def station_heat_index(spark: SparkSession, root: str) -> DataFrame:
    """Heat index of every daily reading."""
    return heat_indices(readings(spark, root))


STATION_HEAT_INDEX_SQL = r"""
SELECT station, obs_date, tmax, rh,
       -42.379 + 2.04901523 * tmax + 10.14333127 * rh - 0.22475541 * tmax * rh - 0.00683783 * tmax * tmax
       - 0.05481717 * rh * rh + 0.00122874 * tmax * tmax * rh + 0.00085282 * tmax * rh * rh
       - 0.00000199 * tmax * tmax * rh * rh AS heat_index
FROM weather_daily
"""


def approx_median(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """An approximate median per station, rank error at most ``1 / accuracy`` of n.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    map-side, so memory does not grow with the group.
    """
    return (df.where(F.col("tmax").isNotNull()).groupBy("station")
            .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx("tmax", 0.5, accuracy).alias("approx_median")))


def station_tmax_median_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median of daily maximum temperature per station."""
    return approx_median(readings(spark, root))


def monthly_normals(df: DataFrame) -> DataFrame:
    """Mean daily maximum and minimum per station and calendar month, every reading of all years weighing the same."""
    return df.groupBy("station", F.month("obs_date").alias("month")).agg(
        F.avg("tmax").alias("mean_tmax"), F.avg("tmin").alias("mean_tmin"))


def station_monthly_normals(spark: SparkSession, root: str) -> DataFrame:
    """Long-term monthly means of every station."""
    return monthly_normals(readings(spark, root))


STATION_MONTHLY_NORMALS_SQL = r"""
SELECT station, CAST(month(obs_date) AS INTEGER) AS month, avg(tmax) AS mean_tmax, avg(tmin) AS mean_tmin
FROM weather_daily GROUP BY ALL
"""


def monthly_anomalies(df: DataFrame) -> DataFrame:
    """How far each month's mean maximum lies above the station's mean for that calendar month.

    Readings are summed once per station, year and month; the normals come from
    those sums, in a window that holds one row per year.
    """
    months = (df.where(F.col("tmax").isNotNull())
              .groupBy("station", F.year("obs_date").alias("year"), F.month("obs_date").alias("month"))
              .agg(F.count(F.lit(1)).alias("n_readings"), F.sum("tmax").alias("_q_sum")))
    years = Window.partitionBy("station", "month")
    return (months.withColumn("mean_tmax", F.col("_q_sum") / F.col("n_readings"))
            .withColumn("normal_tmax", F.sum("_q_sum").over(years) / F.sum("n_readings").over(years))
            .withColumn("anomaly", F.col("mean_tmax") - F.col("normal_tmax")).drop("_q_sum"))


def station_monthly_anomalies(spark: SparkSession, root: str) -> DataFrame:
    """Each month's departure from the station's long-term normal."""
    return monthly_anomalies(readings(spark, root))


STATION_MONTHLY_ANOMALIES_SQL = r"""
WITH r AS (SELECT station, CAST(year(obs_date) AS INTEGER) AS year, CAST(month(obs_date) AS INTEGER) AS month, tmax
           FROM weather_daily WHERE tmax IS NOT NULL),
n AS (SELECT station, month, avg(tmax) AS normal_tmax FROM r GROUP BY ALL),
m AS (SELECT station, year, month, count(*) AS n_readings, avg(tmax) AS mean_tmax FROM r GROUP BY ALL)
SELECT m.*, normal_tmax, mean_tmax - normal_tmax AS anomaly FROM m JOIN n USING (station, month)
"""
