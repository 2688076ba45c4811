"""Shared fixtures: a local Spark session, the test tables and a DuckDB reference connection."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import tempfile

import duckdb
import pytest

from kpiflow.session import build_session

DATA_ROOT = os.environ["TEST_DATA_DIR"]
TABLES = ["statuses", "deliveries", "social_metrics", "chain_blocks", "chain_transactions", "token_transfers",
          "market_documents", "backup_snapshots", "lexicon", "lineitem", "replies", "follows"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[4]", shuffle_partitions=8, app_name="kpiflow-tests")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="kpiflow-tests-"))
    yield session


def sf_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


@pytest.fixture(scope="session")
def small():
    """Folder of the smallest scale."""
    return sf_dir("sf0.001")


@pytest.fixture(scope="session")
def medium():
    """Folder of the scale the reference SQL is checked on."""
    return sf_dir("sf0.01")


def duck_for(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float) and math.isnan(v):
            out.append((1, ""))
        elif isinstance(v, float):
            out.append((2, f"{round(v, 6):+.6e}"))
        else:
            out.append((3, repr(v)))
    return out


def _close(a, b, tol):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_rows_equal(actual, expected, tol: float = 1e-9, ordered: bool = False):
    a = [tuple(_norm(v) for v in r) for r in actual]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a.sort(key=_key)
        e.sort(key=_key)
    for i, (x, y) in enumerate(zip(a, e)):
        assert len(x) == len(y), f"row {i}: width {len(x)} != {len(y)}"
        for j, (u, v) in enumerate(zip(x, y)):
            assert _close(u, v, tol), f"row {i} column {j}: {u!r} != {v!r}\n{x}\n{y}"


def assert_matches_sql(df, sql: str, folder: str, tol: float = 1e-9):
    """The DataFrame equals the DuckDB result of ``sql`` as a multiset (columns in order)."""
    con = duck_for(folder)
    rel = con.sql(sql)
    assert list(rel.columns) == df.columns, f"{rel.columns} != {df.columns}"
    assert_rows_equal(df.collect(), rel.fetchall(), tol)
