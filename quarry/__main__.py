"""Command line: run one job over a folder of tables and write its result.

    python -m quarry list
    python -m quarry run word_count_files --tables /data/tables --out /out/word_counts [--format csv]

On a cluster, submit a small script that calls ``quarry.__main__.main([...])``
with ``spark-submit``; the session then comes from the submitted application,
with the library defaults added.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quarry.plans import corpus, events, fundraiser, incidents, markets, produce, routes, sequences, tracks, weather
from quarry.streaming import counts

MODULES = (corpus, sequences, routes, fundraiser, incidents, tracks, markets, produce, weather, events, counts)


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public job of the plan and streaming modules: functions of ``(spark, root)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    parser = argparse.ArgumentParser(prog="quarry", description="Run a quarry job over stored tables.")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job and write its result")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="output folder")
    run.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name in sorted(available):
            print(name)
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'python -m quarry list'")
    if spark is None:
        from quarry.session import build_session

        spark = build_session()
    result = available[args.job](spark, args.tables)
    writer = result.write.mode("overwrite")
    if args.format == "csv":
        writer.option("header", True).csv(args.out)
    else:
        writer.parquet(args.out)
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
