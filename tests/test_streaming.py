"""Streaming counts equal the batch counts however the input is split or restarted."""

from __future__ import annotations

import os
import tempfile

from table_checks import data_dir
from quarry.plans import corpus, incidents
from quarry.streaming import counts


def as_set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_word_count_stream_survives_restart_and_redelivery(spark):
    base = spark.read.parquet(data_dir("odd") + "/corpus_lines.parquet")
    work = tempfile.mkdtemp(prefix="quarry-stream-")
    src = os.path.join(work, "in")
    parts = base.randomSplit([0.4, 0.3, 0.3], seed=5)
    # The first slice is delivered again inside the last batch.
    batches = [parts[0], parts[1], parts[2].unionByName(parts[0].limit(50))]
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    for i, part in enumerate(batches):
        part.write.parquet(os.path.join(src, f"batch={i}"))
        # A restart after each delivery: a new query on the same checkpoint.
        counts.stream_word_counts(spark, src + "/*", out, ckpt, max_files_per_batch=1)
    got = as_set(spark.read.parquet(out), ["word", "count"])
    want = as_set(corpus.word_counts(base), ["word", "count"])
    assert got == want


def test_incident_stream_counts_late_reports(spark):
    base = spark.read.parquet(data_dir("odd") + "/incidents.parquet")
    work = tempfile.mkdtemp(prefix="quarry-stream-")
    src = os.path.join(work, "in")
    early = base.where("received_at < timestamp_ntz'2021-09-01 00:00:00'")
    late = base.where("received_at >= timestamp_ntz'2021-09-01 00:00:00'")
    out, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    for i, part in enumerate([early, late, early.limit(20)]):
        part.write.parquet(os.path.join(src, f"batch={i}"))
        counts.stream_incident_counts(spark, src + "/*", out, ckpt)
    got = as_set(spark.read.parquet(out), ["incident_day", "code", "incidents"])
    want = as_set(incidents.daily_code_counts(base.dropDuplicates(["incident_id"])),
                  ["incident_day", "code", "incidents"])
    assert got == want


def test_stream_jobs_read_table_folders(spark):
    got = as_set(counts.word_count_stream(spark, data_dir("sf0.001")), ["word", "count"])
    want = as_set(corpus.word_count_files(spark, data_dir("sf0.001")), ["word", "count"])
    assert got == want


def test_a_replaced_file_is_counted_anew(spark, tmp_path):
    def write(name: str, words: str) -> None:
        table = spark.createDataFrame([("f", 1, words)], counts.CORPUS_SCHEMA).toPandas()
        table.to_parquet(tmp_path / "corpus_lines.parquet" / name)

    def counted() -> dict:
        return {r["word"]: r["count"] for r in counts.word_count_stream(spark, str(tmp_path)).collect()}

    (tmp_path / "corpus_lines.parquet").mkdir()
    write("a.parquet", "one two two")
    assert counted() == counted() == {"one": 1, "two": 2}
    write("a.parquet", "three and some more words")
    assert counted() == {w: 1 for w in ("three", "and", "some", "more", "words")}
