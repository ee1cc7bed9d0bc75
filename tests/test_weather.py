"""Station reports against DuckDB queries, a rank-error check and hand-built days."""

from __future__ import annotations

import datetime as dt

import pytest

from table_checks import assert_matches_sql, data_dir, duck
from quarry.plans import weather as wx


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (wx.station_october_mean, wx.STATION_OCTOBER_MEAN_SQL),
    (wx.station_month_series, wx.STATION_MONTH_SERIES_SQL),
    (wx.station_tmax_summary, wx.STATION_TMAX_SUMMARY_SQL),
    (wx.station_tmax_histogram, wx.STATION_TMAX_HISTOGRAM_SQL),
    (wx.hottest_day_per_station, wx.HOTTEST_DAY_SQL),
    (wx.modal_tmax_per_station, wx.MODAL_TMAX_SQL),
    (wx.cumulative_station_precip, wx.CUMULATIVE_PRECIP_SQL),
    (wx.longest_equal_tmax_run, wx.LONGEST_EQUAL_RUN_SQL),
    (wx.station_tmax_area, wx.STATION_TMAX_AREA_SQL),
    (wx.station_heat_index, wx.STATION_HEAT_INDEX_SQL),
    (wx.station_monthly_normals, wx.STATION_MONTHLY_NORMALS_SQL),
    (wx.station_monthly_anomalies, wx.STATION_MONTHLY_ANOMALIES_SQL),
])
def test_matches_sql(spark, scale, job, sql):
    assert_matches_sql(job(spark, data_dir(scale)), sql, scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_median_within_rank_error(spark, scale):
    got = {r["station"]: (r["n"], r["approx_median"]) for r in wx.station_tmax_median_approx(spark, data_dir(scale)).collect()}
    values = {}
    for station, t in duck(scale).execute("SELECT station, tmax FROM weather_daily WHERE tmax IS NOT NULL").fetchall():
        values.setdefault(station, []).append(t)
    assert set(got) == set(values)
    for station, vals in values.items():
        n, v = got[station]
        assert n == len(vals) and v in vals
        assert sum(x < v for x in vals) <= 0.51 * n and sum(x <= v for x in vals) >= 0.49 * n


def days_df(spark, rows):
    return spark.createDataFrame([("S", dt.date(2024, 1, 1) + dt.timedelta(days=d), t, None, p, None)
                                  for d, t, p in rows],
                                 "station string, obs_date date, tmax double, tmin double, prcp double, rh double")


def test_runs_and_area(spark):
    # Day 0..3 at 5, 7, 7, 7 then a gap, 7 again; area over x = 0,1,2,4 with y = 0,1,4,9.
    df = days_df(spark, [(0, 5.0, None), (1, 7.0, None), (2, 7.0, None), (4, 7.0, None), (4, None, None), (6, 5.0, None)])
    run = wx.longest_equal_run(df).first()
    assert (run["run_value"], run["run_length"], run["start_date"]) == (7.0, 3, dt.date(2024, 1, 2))
    area = wx.tmax_area(days_df(spark, [(0, 0.0, None), (1, 1.0, None), (2, 4.0, None), (3, 9.0, None)])).first()
    assert (area["left_area"], area["trapezoid_area"]) == (5.0, 9.5)


def test_histogram_constant_station(spark):
    hist = wx.tmax_histogram(days_df(spark, [(0, 50.0, None), (1, 50.0, None)])).orderBy("bin").collect()
    assert len(hist) == 10 and sum(r["count"] for r in hist) == 2
    assert hist[0]["lower"] == 49.5 and hist[-1]["upper"] == pytest.approx(50.5) and hist[5]["count"] == 2


def test_heat_index_known_value(spark):
    df = spark.createDataFrame([("S", dt.date(2024, 7, 1), 90.0, 70.0)], "station string, obs_date date, tmax double, rh double")
    assert wx.heat_indices(df).first()["heat_index"] == pytest.approx(105.92, abs=0.01)
