"""Incremental counting with Structured Streaming.

Each job reads a folder (or glob) of Parquet files as a stream of new files,
drops rows it has already seen with a stateful ``dropDuplicates`` on the row
key, aggregates, and after every micro-batch overwrites an output table with
the current counts.  Progress (source offsets and state) lives in a checkpoint
folder, so a stopped job restarted on the same folder resumes exactly where it
stopped: every file is processed once and a row delivered again - in the same
or a later batch - is ignored.

No watermark is used: the results must count every row however late it
arrives, so the de-duplication state keeps every key seen.  The state store
is partitioned by key across executors.
"""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.tags import tag_codes
from quarry.functions.text import CLASSIC_SEPARATORS, tokens
from quarry.session import checkpoint_dir
from quarry.sources.versions import read_current, replace_table

CORPUS_SCHEMA = "file_name string, line_no long, value string"
INCIDENT_SCHEMA = ("incident_id long, title string, incident_date timestamp_ntz, received_at timestamp_ntz, "
                   "latitude double, longitude double, category string, verified boolean")


def table_glob(root: str, name: str) -> str:
    """A glob naming a stored table whether it is one file or a folder of parts.

    A file stream needs a folder or a glob, never a bare file path.  The bracket
    makes a glob of the exact name, so tables with longer names stay out.
    """
    return f"{root.rstrip('/')}/{name}.parque[t]"


def _job_folder(spark: SparkSession, name: str, source: str) -> str:
    """Where a job keeps its counts and progress; a new place once a file that it knows has changed.

    A stream knows files by their path alone and would keep the counts of a file
    that was replaced.  So the time and size of every file are noted before it is read.
    """
    digest = hashlib.sha1(source.encode()).hexdigest()[:12]
    # Spark makes a new checkpoint folder for every application; progress must outlive them.
    shared = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    folder = os.path.join(shared, "streams", f"{name}-{digest}")
    files = spark.read.format("binaryFile").load(source).select("path", F.struct("modificationTime", "length").alias("state"))
    noted = read_current(spark, f"{folder}/files")
    run, new = 0, files
    if noted is not None:
        run = noted.agg(F.max("run")).first()[0]
        known = noted.where(F.col("run") == run).select("path", F.col("state").alias("before"))
        if files.join(known, "path").where("state <> before").isEmpty():
            new = files.join(known, "path", "left_anti")
        else:
            run += 1
    if not new.isEmpty():
        new = new.withColumn("run", F.lit(run))
        replace_table(spark, f"{folder}/files", uuid.uuid4().hex, lambda table: new if table is None else table.unionByName(new))
    return os.path.join(folder, f"run-{run}")


def _files(spark: SparkSession, schema: str, max_files_per_batch: int | None):
    """A reader of new files that skips none for its age."""
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    return reader.option("maxFilesPerTrigger", max_files_per_batch) if max_files_per_batch else reader


def run_counts(spark: SparkSession, counts: DataFrame, output: str, checkpoint: str,
               trigger_once: bool = True):
    """Start the streaming aggregation ``counts``; write the full table after each batch.

    With ``trigger_once`` the query processes everything available and stops;
    otherwise the running query is returned.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = (counts.writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(write_batch))
    if trigger_once:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return None
    return writer.start()


def word_count_stream_frame(lines: DataFrame) -> DataFrame:
    """Streaming word counts of a stream of corpus lines."""
    distinct = lines.dropDuplicates(["file_name", "line_no"])
    words = distinct.select(F.explode(tokens(F.col("value"), CLASSIC_SEPARATORS)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def stream_word_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                       max_files_per_batch: int | None = None, trigger_once: bool = True):
    """Keep ``output`` up to date with the word counts of the files under ``source``."""
    reader = _files(spark, CORPUS_SCHEMA, max_files_per_batch)
    return run_counts(spark, word_count_stream_frame(reader.parquet(source)), output, checkpoint, trigger_once)


def word_count_stream(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of the corpus, maintained by a streaming job over its files."""
    source = table_glob(root, "corpus_lines")
    folder = _job_folder(spark, "word_count", source)
    output = os.path.join(folder, "counts")
    stream_word_counts(spark, source, output, os.path.join(folder, "checkpoint"))
    return spark.read.parquet(output)


def incident_counts_stream_frame(reports: DataFrame) -> DataFrame:
    """Streaming distinct-incident counts per (day, code) of a stream of reports."""
    distinct = reports.dropDuplicates(["incident_id"])
    codes = distinct.select(F.to_date("incident_date").alias("incident_day"),
                            F.explode(tag_codes(F.col("category"))).alias("code"))
    return codes.groupBy("incident_day", "code").agg(F.count(F.lit(1)).alias("incidents"))


def stream_incident_counts(spark: SparkSession, source: str, output: str, checkpoint: str,
                           max_files_per_batch: int | None = None, trigger_once: bool = True):
    """Keep ``output`` up to date with daily incident counts per category code."""
    reader = _files(spark, INCIDENT_SCHEMA, max_files_per_batch)
    return run_counts(spark, incident_counts_stream_frame(reader.parquet(source)), output, checkpoint,
                      trigger_once)


def incident_code_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Daily incident counts per code, maintained by a streaming job over the reports."""
    source = table_glob(root, "incidents")
    folder = _job_folder(spark, "incident_counts", source)
    output = os.path.join(folder, "counts")
    stream_incident_counts(spark, source, output, os.path.join(folder, "checkpoint"))
    return spark.read.parquet(output)
