"""Numbered lines of text files, small and cut into many ranges."""

from __future__ import annotations

import random
import re

import pytest

from quarry.sources.text import read_numbered_lines


@pytest.fixture
def small_ranges(spark):
    """Cut files into ranges of about 700 bytes."""
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    yield
    spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def made_files() -> dict[str, str]:
    """Made-up texts: every kind of line end, byte-order marks, blank lines, long lines and none at all."""
    random.seed(2)
    pieces = ["", " padded ", "tab\there", "form\ffeed", "é ü 漢字 😀", "﻿mark", "x" * 900, "  separator", "\x85 next"]
    mixed = "".join(random.choice(pieces) + random.choice(["\n", "\r\n", "\r"]) for _ in range(400))
    return {"mixed.txt": mixed, "marked.txt": "﻿﻿first\nsecond", "empty.txt": "", "blank.txt": "\n\n\r\n", "one.txt": "only",
            "crlf.txt": "ab\r\n" * 1000}


def test_every_line_keeps_its_place(spark, tmp_path, small_ranges):
    expected = []
    for name, text in made_files().items():
        (tmp_path / name).write_bytes(text.encode())
        lines = re.split("\r\n|\r|\n", text.removeprefix("﻿"))
        expected += [(name, i, line) for i, line in enumerate(lines[:-1] if lines[-1] == "" else lines, 1)]
    lines = read_numbered_lines(spark, str(tmp_path))
    assert lines.rdd.getNumPartitions() > 20
    got = [(r["file_path"].rsplit("/", 1)[1], r["line_no"], r["value"]) for r in lines.collect()]
    assert sorted(got) == sorted(expected)


def test_folder_names_become_columns(spark, tmp_path):
    for day in ("01", "2"):
        (tmp_path / f"day={day}").mkdir()
        (tmp_path / f"day={day}" / "a.txt").write_text("x\ny\n")
    got = read_numbered_lines(spark, str(tmp_path), "day string").select("day", "line_no", "value").collect()
    assert sorted(map(tuple, got)) == [("01", 1, "x"), ("01", 2, "y"), ("2", 1, "x"), ("2", 2, "y")]
