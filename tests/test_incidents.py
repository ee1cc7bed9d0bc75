"""Incident jobs against DuckDB queries and hand-built reports."""

from __future__ import annotations

import datetime as dt

import pytest

from table_checks import assert_matches_sql, data_dir
from quarry.plans import incidents as inc


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (inc.incident_category_dictionary, inc.INCIDENT_CATEGORY_DICTIONARY_SQL),
    (inc.incident_tag_vocabulary, inc.INCIDENT_TAG_VOCABULARY_SQL),
    (inc.incident_category_indicators, inc.INCIDENT_CATEGORY_INDICATORS_SQL),
    (inc.incident_counts_by_code, inc.INCIDENT_COUNTS_BY_CODE_SQL),
    (inc.incident_verified_share, inc.INCIDENT_VERIFIED_SHARE_SQL),
    (inc.incident_report_delay, inc.INCIDENT_REPORT_DELAY_SQL),
    (inc.incident_hotspots, inc.INCIDENT_HOTSPOTS_SQL),
])
def test_matches_sql(spark, scale, job, sql):
    assert_matches_sql(job(spark, data_dir(scale)), sql, scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_daily_code_counts_match_sql(spark, scale):
    df = inc.daily_code_counts(inc.incidents(spark, data_dir(scale)))
    assert_matches_sql(df, inc.INCIDENT_CODE_COUNTS_SQL, scale)


SCHEMA = ("incident_id long, title string, incident_date timestamp_ntz, received_at timestamp_ntz, "
          "latitude double, longitude double, category string, verified boolean")


def test_tags_codes_and_labels(spark):
    t = dt.datetime(2021, 8, 1)
    rows = [(1, "a", t, t, 19.0, -72.0, "1a. local | Fire,  1a. Fire , , 2. Water,", True),
            (2, "b", t, t, 18.0, -72.0, "3. Edge", False),
            (3, "c", t, t, None, -72.0, "4. Null lat", None),
            (4, "d", t, t, 19.5, -71.0, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    vocab = [r["tag"] for r in inc.tag_vocabulary(df).orderBy("rank").collect()]
    assert vocab == ["1a. Fire", "1a. local | Fire", "2. Water"]
    dictionary = {r["code"]: r["label"] for r in inc.category_dictionary(df).collect()}
    assert dictionary == {"1a": "Fire", "2": "Water"}
    flags = {(r["incident_id"], r["code"]): r["present"] for r in inc.category_indicators(df).collect()}
    assert flags == {(1, "1a"): 1, (1, "2"): 1}
    counts = {r["code"]: r["incidents"] for r in inc.counts_by_code(df).collect()}
    assert counts == {"1a": 1, "2": 1, "3": 1, "4": 1}


def test_negative_delay_splits_with_floor(spark):
    t = dt.datetime(2021, 8, 1, 12, 0, 0)
    rows = [(1, "a", t, t - dt.timedelta(seconds=1, microseconds=500000), 0.0, 0.0, None, None),
            (2, "b", t, t + dt.timedelta(days=2, hours=3, minutes=4, seconds=5, microseconds=900000),
             0.0, 0.0, None, None)]
    got = {r["incident_id"]: (r["delay_seconds"], r["days"], r["hours"], r["minutes"], r["seconds"])
           for r in inc.report_delay(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[1] == (-2, -1, 23, 59, 58)
    assert got[2] == (183845, 2, 3, 4, 5)
