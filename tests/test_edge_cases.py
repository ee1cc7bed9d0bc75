"""Odd inputs whose results are easy to get wrong, all made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest

from quarry.functions.dates import parse_mdy
from quarry.plans import corpus, incidents, markets, records, tracks


def test_a_line_break_is_not_part_of_a_date_or_number(spark):
    df = spark.createDataFrame([("1/4/15",), ("1/4/15\n",)], "d string")
    assert [r[0] for r in df.select(parse_mdy(df["d"])).collect()] == [dt.date(2015, 1, 4), None]
    cells = spark.createDataFrame([(1, "5;7\n;2")], "id long, cell string")
    assert records.packed_totals(cells, ["id"], ["cell"]).first()["total_genomes"] == 7


def test_a_missing_price_fails_whatever_is_selected(spark):
    lines = spark.createDataFrame([(1, 1, 2.0), (1, None, 1.0)], "basket long, item long, amount double")
    prices = spark.createDataFrame([(1, 3.0)], "item long, price double")
    with pytest.raises(Exception, match="no price for item NULL"):
        records.basket_values(lines, prices).select("n_lines").collect()


def test_shift_ties_go_to_the_first_letter_at_any_line_number(spark):
    for second in (2, 2**32):
        rows = spark.createDataFrame([("f", 1, "b"), ("f", second, "a")], "file_name string, line_no long, value string")
        assert {r["shift"] for r in corpus.shift_decode(rows).collect()} == {23}


def test_delay_does_not_depend_on_the_session_time_zone(spark):
    row = (1, dt.datetime(2024, 3, 10, 1, 0), dt.datetime(2024, 3, 10, 4, 0))
    df = spark.createDataFrame([row], "incident_id long, incident_date timestamp_ntz, received_at timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert incidents.report_delay(df).first()["delay_seconds"] == 3 * 3600
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_series_without_a_common_month_stay_in_the_matrix(spark):
    days = [("AAAA", dt.date(2020, m, 3), float(m)) for m in range(1, 7)]
    days += [("BBBB", d, c * c) for _, d, c in days] + [("CCCC", dt.date(2020, 6, 3), 5.0)]
    panel = spark.createDataFrame(days, "ticker string, ts date, close double")
    members = spark.createDataFrame([("S", t) for t in ("AAAA", "BBBB", "CCCC")], "sector string, ticker string")
    matrix = markets.monthly_matrix(panel, members, ["S"])
    assert [(r["corr"], r["n_months"]) for r in matrix.collect()] == [(None, 0)] * 9
    assert [r["strength"] for r in markets.node_strength(matrix).collect()] == [0.0] * 3


def test_the_winner_line_is_written_for_an_empty_side(spark, tmp_path):
    df = spark.createDataFrame([(2020, None)], "year int, popularity double")
    tracks.write_parity_report(tracks.parity_report(df), str(tmp_path / "report"))
    assert [r[0] for r in spark.read.text(str(tmp_path / "report" / "winner")).collect()] == ["odd,"]
