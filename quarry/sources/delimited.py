"""CSV files with faults: quoted line breaks stay in their cell, unreadable cells are flagged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BYTE_ORDER_MARK = "﻿"


def read_flagged_csv(spark: SparkSession, path: str, schema: str, flag: str = "readable") -> DataFrame:
    """UTF-8 CSV files that share a header, typed by ``schema``, which names the wanted columns in any order.

    A quoted cell may hold commas, line breaks and doubled quotes; white space
    is kept.  Empty cells are NULL.  A cell that does not read as its column's
    type is NULL as well and makes ``flag`` false.

    Only a whole file tells which line breaks are quoted, so each file is read by
    one task; exports should come as many files.
    """
    cells = (spark.read.option("header", True).option("multiLine", True).option("quote", '"').option("escape", '"')
             .option("encoding", "UTF-8").option("lineSep", "\n").csv(path))
    cells = cells.toDF(*[c.removeprefix(BYTE_ORDER_MARK) for c in cells.columns])
    typed, unread = [], F.lit(False)
    for field in StructType.fromDDL(schema):
        text = F.nullif(F.col(f"`{field.name}`"), F.lit(""))
        value = text.try_cast(field.dataType)
        typed.append(value.alias(field.name))
        unread = unread | (text.isNotNull() & value.isNull())
    return cells.select(*typed, (~unread).alias(flag))
