"""Shared fixtures: one local Spark session and DuckDB views over the test tables.

The folder holding the sf0.001, sf0.01 and sf0.1 datasets comes from the
TEST_DATA_DIR environment variable.
"""

from __future__ import annotations

import math
import os
import sys
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

REPO = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
TABLES = ("raw_transactions", "payment_file_lines", "web_sessions")


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    # Python workers import the package from the repository checkout.
    os.environ["PYTHONPATH"] = os.pathsep.join(p for p in (REPO, os.environ.get("PYTHONPATH")) if p)
    os.environ.setdefault("PYSPARK_PYTHON", sys.executable)
    scratch = tempfile.mkdtemp(prefix="payrisk-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("payrisk-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .config("spark.driver.memory", "6g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return data_dir("sf0.001")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"create view {t} as select * from '{folder}/{t}.parquet'")
    return con


def norm(v):
    """Comparable form of a value: rounded floats, nested rows as sorted tuples."""
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.10g}")
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=True))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def rows_of(df) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=_key)


def sql_rows(con, sql: str) -> list[tuple]:
    return sorted((tuple(norm(v) for v in r) for r in con.sql(sql).fetchall()), key=_key)
