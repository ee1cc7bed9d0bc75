"""The command line runs a job and writes its result."""

from __future__ import annotations

import os
import tempfile

from table_checks import data_dir
from quarry.__main__ import jobs, main
from quarry.plans import corpus


def test_jobs_are_discovered():
    found = jobs()
    assert "word_count_files" in found and "return_correlation_matrix" in found and "word_count_stream" in found
    assert "distinct_lines" not in found


def test_run_writes_the_result(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="quarry-cli-"), "wc")
    assert main(["run", "word_count_files", "--tables", data_dir("sf0.001"), "--out", out], spark=spark) == 0
    back = spark.read.parquet(out)
    want = corpus.word_count_files(spark, data_dir("sf0.001"))
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0
