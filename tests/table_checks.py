"""Shared test helpers: one local Spark session and DuckDB views over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from quarry.session import build_session

TABLES = [
    "corpus_lines", "tracks", "produce_sales", "price_panel", "sector_members", "roster",
    "ledger", "incidents", "weather_daily", "fx_rates", "dna_reads", "routes",
    "customer", "supplier", "part", "orders", "lineitem", "events", "nation", "region",
    "documents", "ridership",
]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.01``, ``odd``, ...) under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        master="local[4]", app_name="quarry-tests", shuffle_partitions=8,
        conf={"spark.driver.memory": "4g", "spark.sql.adaptive.coalescePartitions.enabled": "false"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="quarry-test-ckpt-"))
    yield session
    session.stop()


_duck_cache: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(scale: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``scale`` registered as a view."""
    if scale not in _duck_cache:
        con = duckdb.connect()
        root = data_dir(scale)
        for name in TABLES:
            path = os.path.join(root, f"{name}.parquet")
            if os.path.exists(path):
                con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
        _duck_cache[scale] = con
    return _duck_cache[scale]


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 2) + 0.0
    if hasattr(v, "asDict"):
        v = v.asDict(recursive=False)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    return v


def normalise_rows(rows, digits: int = 6):
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: repr(r))


def spark_rows(df, columns):
    return [tuple(r[c] for c in columns) for r in df.select(*columns).collect()]


def assert_matches_sql(df, sql: str, scale: str, digits: int = 6):
    """The DataFrame holds exactly the rows of the DuckDB query (any order)."""
    con = duck(scale)
    res = con.execute(sql)
    columns = [d[0] for d in res.description]
    expected = normalise_rows(res.fetchall(), digits)
    assert sorted(df.columns) == sorted(columns), (df.columns, columns)
    got = normalise_rows(spark_rows(df, columns), digits)
    if got != expected:
        missing = [r for r in expected if r not in set(got)][:5]
        extra = [r for r in got if r not in set(expected)][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; missing {missing}; unexpected {extra}")
