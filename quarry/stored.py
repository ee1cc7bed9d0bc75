"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

import atexit
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from quarry.session import checkpoint_dir

_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()  # where the tables of this run lie


def new_folder(spark: SparkSession) -> str:
    """A fresh folder below the checkpoint folder, removed when this process ends."""
    path = f"{checkpoint_dir(spark)}/quarry-{uuid.uuid4().hex}"
    atexit.register(_remove, spark, path)
    return path


def _remove(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    if jvm is None or spark.sparkContext._jsc is None:  # the session has ended; so has the way to the folder
        return
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Cuts the lineage like a checkpoint, in compressed columns, and later readers
    load only the columns they need.  The table stays until this process ends or
    :func:`discard` removes it.
    """
    path = new_folder(df.sparkSession)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _FOLDERS[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Remove tables that :func:`stored` returned, once nothing reads them any more."""
    for table in tables:
        path = _FOLDERS.pop(table, None)
        if path:
            _remove(table.sparkSession, path)


def drop_shuffles(spark: SparkSession) -> None:
    """Let Spark remove the shuffle files of finished queries now.

    It does so once the JVM has collected their plans, which can take until long
    after a large job has filled the disks.
    """
    spark.sparkContext._jvm.System.gc()
