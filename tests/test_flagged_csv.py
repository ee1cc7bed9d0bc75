"""Typed CSV reading: quoted line breaks, byte-order marks, column order and unreadable cells."""

from __future__ import annotations

import datetime as dt

from quarry.sources.delimited import read_flagged_csv

# Made-up records; the second file names its columns in another order.
FIRST = '''﻿id,name,at,share
1,"a, ""b""
c\r\nd",2024-01-02 03:04:05.000006,0.5
2, padded ,,many
3,"",never,1e3
x,"
",2024-01-02 03:04:05,
'''
SECOND = "share,at,extra,id,name\n-1,2024-02-30 00:00:00,?,4,last\n"


def test_cells_are_typed_and_flagged(spark, tmp_path):
    for name, text in (("one", FIRST), ("two", SECOND)):
        (tmp_path / name).mkdir()
        (tmp_path / name / "a.csv").write_bytes(text.encode())
    schema = "id long, name string, at timestamp_ntz, share double"
    got = [tuple(r) for name in ("one", "two") for r in read_flagged_csv(spark, str(tmp_path / name), schema).collect()]
    moment = dt.datetime(2024, 1, 2, 3, 4, 5)
    assert got == [
        (1, 'a, "b"\nc\r\nd', moment.replace(microsecond=6), 0.5, True),
        (2, " padded ", None, None, False),
        (3, None, None, 1000.0, False),
        (None, "\n", moment, None, False),
        (4, "last", None, -1.0, False)]
