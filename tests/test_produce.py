"""Produce and exchange-rate reports against DuckDB queries and hand-built rows."""

from __future__ import annotations


import pytest

from table_checks import assert_matches_sql, data_dir
from quarry.plans import produce as pr


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (pr.produce_daily_type_totals, pr.PRODUCE_DAILY_TYPE_TOTALS_SQL),
    (pr.produce_region_year_leaders, pr.PRODUCE_REGION_YEAR_LEADERS_SQL),
    (pr.produce_city_monthly_price, pr.PRODUCE_CITY_MONTHLY_PRICE_SQL),
    (pr.produce_leading_region_types, pr.PRODUCE_LEADING_REGION_TYPES_SQL),
    (pr.sale_date_validation, pr.SALE_DATE_VALIDATION_SQL),
    (pr.average_price_features, pr.AVERAGE_PRICE_FEATURES_SQL),
    (pr.fx_seasonal_grid, pr.FX_SEASONAL_GRID_SQL),
])
def test_matches_sql(spark, scale, job, sql):
    assert_matches_sql(job(spark, data_dir(scale)), sql, scale)


def test_date_rules(spark):
    texts = ["1/4/15", "02/29/16", "2/29/17", "13/1/15", "1/32/15", "12/31/69", " 1/4/15", "2015-01-04", None, "1/4/2015"]
    df = spark.createDataFrame([(t,) for t in texts], "sale_date string")
    got = {r["sale_date"]: (r["reason"], r["year"]) for r in pr.date_validation(df).collect()}
    assert got["1/4/15"] == ("ok", 2015) and got["02/29/16"] == ("ok", 2016)
    assert got["2/29/17"][0] == "bad_day" and got["13/1/15"][0] == "bad_month" and got["1/32/15"][0] == "bad_day"
    assert got["12/31/69"] == ("ok", 1969)
    assert got[" 1/4/15"][0] == "malformed" and got["2015-01-04"][0] == "malformed" and got["1/4/2015"][0] == "malformed"
    assert got[None] == ("missing", None)


def test_price_features_edges(spark):
    df = spark.createDataFrame([("r", "1/4/15", "organic", x) for x in [1.5, -0.1, 0.0, None, 0.3]],
                               "region string, sale_date string, type string, average_price double")
    rows = {r["average_price"]: r for r in pr.price_features(df).collect()}
    assert rows[1.5]["price_label"] == "$1.50" and rows[-0.1]["price_label"] == "-$0.10"
    assert rows[-0.1]["root"] is None and rows[0.0]["ln"] is None and rows[0.0]["root"] == 0.0
    assert rows[-0.1]["floor_div"] == -1 and rows[-0.1]["floor_mod"] == pytest.approx(0.15)
    assert rows[None]["price_label"] is None and rows[None]["squared"] is None


def test_fx_by_position(spark):
    cols = ["row_no", "when"] + [f"c{i}" for i in range(2, 14)]
    row = lambda n, d, v: tuple([n, d] + ["x"] * 5 + [v] + ["y"] * 6)
    df = spark.createDataFrame([row(1, "2001-01-02", "1.5"), row(2, "2001-01-03", "ND"), row(3, "2001-01-04", " 2.5 "),
                                row(4, "2001-01-05", "1,5"), row(5, "bad", "1.0")], cols)
    got = [(r["month"], r["year"], r["mean_rate"], r["n_days"]) for r in pr.seasonal_grid(df).collect()]
    assert got == [(1, 2001, 2.0, 2)]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_region_type_pivot_matches_sql(spark, scale):
    assert_matches_sql(pr.produce_region_type_pivot(spark, data_dir(scale)), pr.PRODUCE_REGION_TYPE_PIVOT_SQL, scale)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_event_purchase_share_matches_sql(spark, scale):
    from quarry.plans import events
    assert_matches_sql(events.event_purchase_share(spark, data_dir(scale)), events.EVENT_PURCHASE_SHARE_SQL, scale)
