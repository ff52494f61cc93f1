"""Shared fixtures: one local Spark session and the run-table folders to test on.

The folder holding sf0.001, sf0.01 and sf0.1 comes from the TEST_DATA_DIR
environment variable.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import duckdb
import pytest

from readflow.session import build_session
from readflow.sources.tables import TABLE_COLUMNS, table_path


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def table_folders() -> list[str]:
    """Small scales plus the folder of odd rows (NULLs, repeats, repeated keys)."""
    root = data_root()
    names = ["sf0.001", "sf0.01", "odd"]
    return [os.path.join(root, n) for n in names if os.path.isdir(os.path.join(root, n))]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="readflow-tests", shuffle_partitions=8, extra={
        "spark.checkpoint.dir": tempfile.mkdtemp(prefix="readflow-test-ckpt-")})
    yield session
    session.stop()


@pytest.fixture(params=table_folders(), ids=lambda p: os.path.basename(p))
def folder(request) -> str:
    return request.param


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def rows_of(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def duck_rows(folder: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_COLUMNS:
        path = table_path(folder, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    got = cur.fetchall()
    assert names == columns, f"columns differ: sql {names} vs job {columns}"
    return sorted((tuple(_norm(v) for v in r) for r in got), key=repr)


def assert_matches_sql(df, folder: str, sql: str) -> None:
    expected = duck_rows(folder, sql, df.columns)
    actual = rows_of(df)
    assert len(actual) == len(expected), f"{len(actual)} rows vs {len(expected)} from SQL"
    assert actual == expected
