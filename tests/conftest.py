"""Shared fixtures: one local Spark session, the test data folders and a DuckDB oracle."""

from __future__ import annotations

import math
import os
import tempfile

import duckdb
import pandas as pd
import pytest
from pyspark.sql import SparkSession

from tessera.sources.tables import TABLES, table_path


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tessera-tests-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tessera-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("TEST_DATA_DIR must name the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    return f"{data_root}/sf0.01"


def duck_connection(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = table_path(base, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck():
    cache: dict[str, duckdb.DuckDBPyConnection] = {}

    def get(base: str) -> duckdb.DuckDBPyConnection:
        if base not in cache:
            cache[base] = duck_connection(base)
        return cache[base]

    return get


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            col = out[c]
            if getattr(col.dt, "tz", None) is not None:
                col = col.dt.tz_convert("UTC").dt.tz_localize(None)
            out[c] = col.astype("datetime64[us]")
    return out


def _same_value(a, b, tol: float) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, (list, tuple)) or hasattr(a, "tolist"):
        a = list(a.tolist() if hasattr(a, "tolist") else a)
        b = list(b.tolist() if hasattr(b, "tolist") else b) if b is not None else None
        if b is None or len(a) != len(b):
            return False
        return all(_same_value(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        if b is None or (isinstance(b, float) and math.isnan(b)):
            return False
        return abs(float(a) - float(b)) <= tol * max(1.0, abs(float(a)), abs(float(b)))
    return a == b


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key, tol=1e-9):
    """Compare two result tables as sets of rows, ordered by ``key`` (all columns if None)."""
    assert list(actual.columns) == list(expected.columns), (actual.columns, expected.columns)
    assert len(actual) == len(expected), (len(actual), len(expected))
    actual, expected = _normalize(actual), _normalize(expected)
    order = list(key) if key else list(actual.columns)
    actual = actual.sort_values(order, kind="mergesort").reset_index(drop=True)
    expected = expected.sort_values(order, kind="mergesort").reset_index(drop=True)
    for c in actual.columns:
        left = actual[c].astype(object).where(actual[c].notna(), None).tolist()
        right = expected[c].astype(object).where(expected[c].notna(), None).tolist()
        bad = [i for i, (x, y) in enumerate(zip(left, right)) if not _same_value(x, y, tol)]
        assert not bad, f"column {c}: {len(bad)} rows differ, first {left[bad[0]]!r} vs {right[bad[0]]!r}"


@pytest.fixture(scope="session")
def matches_sql(duck):
    """Check a Spark result against SQL run by DuckDB over the same folder."""

    def check(df, sql: str, base: str, key=None, tol: float = 1e-9):
        actual = df.toPandas()
        expected = duck(base).sql(sql).df()
        expected.columns = list(actual.columns) if len(expected.columns) == len(actual.columns) else expected.columns
        assert_frames_match(actual, expected, key, tol)
        return actual

    return check
