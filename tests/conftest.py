"""Shared fixtures: one local Spark session and a DuckDB restatement helper."""

from __future__ import annotations

import glob
import math
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001")
    return root


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def mid_dir() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd_dir() -> str:
    """Small tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="session")
def spark():
    builder = (SparkSession.builder.master("local[4]")
               .appName("tillroll-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.session.timeZone", "UTC"))
    session = builder.getOrCreate()
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


def rows_of(df):
    return [tuple(r) for r in df.collect()]


def duck(sql: str, source_dir: str):
    """Run a DuckDB statement over the Parquet tables of ``source_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.basename(path)[:-len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = rel.columns
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return ("f", v)
    if hasattr(v, "as_tuple"):  # Decimal
        return ("f", float(v))
    return ("v", v)


def _key(row):
    return tuple((x is None, str(type(x).__name__) if x is not None else "",
                  x if x is not None else 0) for x in
                 (float(v) if hasattr(v, "as_tuple") else v for v in row))


def same_rows(actual, expected, rel=1e-9, ordered=False) -> None:
    """Assert two row lists hold the same rows (doubles to ``rel``)."""
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = list(actual) if ordered else sorted(actual, key=_key)
    e = list(expected) if ordered else sorted(expected, key=_key)
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            nx, ny = _norm(x), _norm(y)
            if nx[0] == "f" or ny[0] == "f":
                if x is None or y is None:
                    assert x is None and y is None, (ra, re_)
                else:
                    fx, fy = float(x), float(y)
                    assert math.isclose(fx, fy, rel_tol=rel, abs_tol=1e-9), (ra, re_)
            else:
                assert x == y, (ra, re_)


def compare_with_sql(df, sql: str, source_dir: str, ordered=False) -> None:
    """Compare a DataFrame with a DuckDB restatement over the same tables."""
    cols, expected = duck(sql, source_dir)
    assert df.columns == cols, (df.columns, cols)
    actual = [tuple(r) for r in df.collect()]
    same_rows(actual, expected, ordered=ordered)
