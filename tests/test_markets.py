"""Market correlation jobs against DuckDB queries and a small pandas check."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from table_checks import assert_matches_sql, data_dir
from quarry.plans import markets as mk


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (mk.return_correlation_matrix, mk.RETURN_CORRELATION_MATRIX_SQL),
    (mk.monthly_return_network, mk.MONTHLY_RETURN_NETWORK_SQL),
    (mk.sector_node_strength, mk.SECTOR_NODE_STRENGTH_SQL),
    (mk.yearly_log_return_network, mk.YEARLY_LOG_RETURN_NETWORK_SQL),
    (mk.within_sector_correlation, mk.WITHIN_SECTOR_CORRELATION_SQL),
    (mk.price_window_scan, mk.PRICE_WINDOW_SCAN_SQL),
    (mk.stock_correlation_report, mk.STOCK_CORRELATION_REPORT_SQL),
])
def test_matches_sql(spark, scale, job, sql):
    assert_matches_sql(job(spark, data_dir(scale)), sql, scale)


def test_monthly_matrix_matches_pandas(spark):
    days = pd.bdate_range("2020-01-01", "2020-12-31")
    rng = np.random.default_rng(1)
    prices = {"AAA": 10 + rng.random(len(days)).cumsum(), "BBB": 5 + rng.random(len(days)).cumsum(),
              "CCC": np.full(len(days), 7.0)}
    rows = [(t, d.date(), float(v[i])) for t, v in prices.items() for i, d in enumerate(days)]
    # CCC starts late: its first month has no price, which drops January's return for all.
    rows = [r for r in rows if not (r[0] == "CCC" and r[1] < dt.date(2020, 2, 1))]
    panel = spark.createDataFrame(rows, "ticker string, ts date, close double")
    members = spark.createDataFrame([("Tech", "AAA"), ("Tech", "BBB"), ("Auto", "CCC")], "sector string, ticker string")
    got = {(r["ticker_a"], r["ticker_b"]): r["corr"] for r in mk.monthly_matrix(panel, members, ["Tech", "Auto"]).collect()}
    wide = pd.DataFrame({t: pd.Series(dict(((d, p) for t2, d, p in rows if t2 == t))) for t in prices})
    wide.index = pd.to_datetime(wide.index)
    monthly = wide.resample("ME").last().ffill().pct_change(fill_method=None).dropna()
    expected = monthly.corr()
    assert got[("AAA", "BBB")] == pytest.approx(expected.loc["AAA", "BBB"], abs=1e-9)
    assert got[("AAA", "AAA")] == pytest.approx(1.0, abs=1e-9)
    assert got[("CCC", "AAA")] is None and got[("CCC", "CCC")] is None
    strength = {r["ticker"]: r["strength"] for r in mk.node_strength(mk.monthly_matrix(panel, members, ["Tech", "Auto"])).collect()}
    assert strength["CCC"] == 0.0
    assert strength["AAA"] == pytest.approx(50 * (1 + abs(expected.loc["AAA", "BBB"])), abs=1e-6)


def test_empty_selection_gives_no_rows(spark):
    assert mk.return_correlation_matrix(spark, data_dir("sf0.01"), ["No Such Sector"]).count() == 0


def test_network_outputs_are_written(spark):
    out = tempfile.mkdtemp(prefix="quarry-net-")
    mk.write_network(spark, data_dir("sf0.01"), out)
    edges = spark.read.option("header", True).csv(os.path.join(out, "edges"))
    assert edges.count() == mk.monthly_return_network(spark, data_dir("sf0.01")).count()


def test_blocked_pairing_does_not_change_the_matrix(spark):
    from quarry.operators.timeseries import correlation_matrix
    rows = [(k, p, float((p * 7 + i * 3) % 11)) for i, k in enumerate("ABCDEFG") for p in range(12)]
    df = spark.createDataFrame(rows, "k string, period int, ret double")
    one = {(r["a"], r["b"]): (r["n"], r["corr"]) for r in correlation_matrix(df, "k", blocks=1).collect()}
    five = {(r["a"], r["b"]): (r["n"], r["corr"]) for r in correlation_matrix(df, "k", blocks=5).collect()}
    assert one.keys() == five.keys() and len(one) == 49
    for key, (n, r) in one.items():
        assert five[key][0] == n and (r is None and five[key][1] is None or five[key][1] == pytest.approx(r))


def test_yearly_matrix_is_written_for_every_pair(spark, tmp_path):
    mk.write_yearly_matrix(spark, data_dir("sf0.01"), str(tmp_path / "yearly"))
    schema = "ticker_a string, ticker_b string, corr double, n_years long"
    matrix = {(r[0], r[1]): r["corr"] for r in spark.read.option("header", True).schema(schema).csv(str(tmp_path / "yearly")).collect()}
    tickers = {a for a, _ in matrix}
    assert len(matrix) == len(tickers) ** 2 and all(matrix[a, b] == matrix[b, a] for a, b in matrix)
    edges = mk.yearly_log_return_network(spark, data_dir("sf0.01")).collect()
    assert edges and all(matrix[r["ticker_a"], r["ticker_b"]] == pytest.approx(r["corr"]) for r in edges)


def test_edge_labels_drop_trailing_zeros(spark):
    values = {0.3: "0.3", 1.0: "1.0", -0.001: "-0.0", -0.354: "-0.35", 0.125: "0.12", 0.999: "1.0", 0.104: "0.1"}
    matrix = spark.createDataFrame([("A", f"B{i}", r) for i, r in enumerate(values)], "ticker_a string, ticker_b string, corr double")
    got = mk.correlation_edges(matrix).orderBy("ticker_b").collect()
    assert [r["label"] for r in got] == list(values.values())


def test_written_network_covers_the_range_of_the_query(spark, tmp_path):
    days = pd.bdate_range("2013-01-01", "2016-12-31")
    random = np.random.default_rng(4)
    rows = [(t, d.date(), float(v)) for t in ("AAAA", "BBBB", "CCCC") for d, v in zip(days, 10 + random.random(len(days)))]
    spark.createDataFrame(rows, "ticker string, ts date, close double").write.parquet(f"{tmp_path}/price_panel.parquet")
    members = [("Technology", t) for t in ("AAAA", "BBBB", "CCCC")]
    spark.createDataFrame(members, "sector string, ticker string").write.parquet(f"{tmp_path}/sector_members.parquet")
    mk.write_network(spark, str(tmp_path), f"{tmp_path}/out")
    written = spark.read.option("header", True).csv(f"{tmp_path}/out/edges").select("ticker_a", "ticker_b", "label").collect()
    asked = mk.monthly_return_network(spark, str(tmp_path)).select("ticker_a", "ticker_b", "label").collect()
    assert sorted(written) == sorted(asked) and len(asked) == 3
    months = spark.read.option("header", True).csv(f"{tmp_path}/out/matrix").select("n_months").distinct().collect()
    assert [r["n_months"] for r in months] == ["23"]


def test_backbone_holds_the_network_together(spark):
    edges = [tuple(r) for r in mk.monthly_return_network(spark, data_dir("sf0.1"), start="2000-01-01").collect()]
    part, expected = {t: t for e in edges for t in e[:2]}, set()
    for a, b, weight, color, _ in sorted(edges, key=lambda e: (-round(e[2], 9), e[0], e[1])):
        if part[a] != part[b]:
            expected.add((a, b, color))
            part = {t: part[a] if p == part[b] else p for t, p in part.items()}
    got = mk.return_network_backbone(spark, data_dir("sf0.1")).collect()
    assert {(r["ticker_a"], r["ticker_b"], r["color"]) for r in got} == expected and expected
