"""Tables replaced in place: reruns, unfinished writes and running readers."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from quarry.plans.records import update_in_place
from quarry.sources.versions import read_current, replace_table

COLUMNS = ("item", "name", "price")


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.select(*COLUMNS).collect())


def test_merged_tables_replace_the_old_one(spark, tmp_path):
    path, schema = str(tmp_path / "prices"), "item long, name string, price double"
    base = spark.createDataFrame([(1, "a", 1.0), (2, "b", 2.0)], schema)
    assert replace_table(spark, path, "base", lambda _: base)
    reader = read_current(spark, path)
    changes = spark.createDataFrame([(2, "new name", 2.5), (3, "c", 3.0)], schema)

    merged = update_in_place(spark, path, changes, "2024-05-01", *COLUMNS)
    assert rows(merged) == [(1, "a", 1.0), (2, "b", 2.5), (3, "c", 3.0)]
    assert {r["item"]: r["status"] for r in merged.collect()} == {1: "unchanged", 2: "updated", 3: "inserted"}
    assert rows(reader) == [(1, "a", 1.0), (2, "b", 2.0)]  # still reads the version that it opened

    files = sorted(p.name for p in (tmp_path / "prices").iterdir())
    again = update_in_place(spark, path, changes.withColumn("price", F.lit(9.0)), "2024-05-01", *COLUMNS)
    assert rows(again) == rows(merged) and sorted(p.name for p in (tmp_path / "prices").iterdir()) == files


def test_a_failed_write_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "prices")
    replace_table(spark, path, "base", lambda _: spark.range(5).toDF("item"))

    def fails(table):
        return table.repartition(3).select(F.when(F.col("item") == 4, F.raise_error(F.lit("stopped")).cast("long")).otherwise(F.col("item")).alias("item"))

    with pytest.raises(PySparkException):
        replace_table(spark, path, "half", fails)
    assert read_current(spark, path).count() == 5
    assert replace_table(spark, path, "half", lambda table: table.where("item > 2"))
    assert read_current(spark, path).count() == 2
    with pytest.raises(ValueError):
        replace_table(spark, path, "a/b", lambda table: table)
