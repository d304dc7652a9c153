"""Shared fixtures: one local Spark session and DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ("report_lines", "sales_transactions", "stock_inventory", "etl_log")


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]").appName("loomledger-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.driver.memory", "6g")
               .config("spark.sql.adaptive.enabled", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return f"{data_root()}/sf0.001"


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = f"{folder}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 6))
    if isinstance(v, decimal.Decimal):
        return ("d", v.normalize() if v == v else v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("d", decimal.Decimal(v).normalize())
    if isinstance(v, dt.datetime):
        return ("t", v)
    if isinstance(v, dt.date):
        return ("a", v)
    if v is None:
        return ("", "")
    return ("s", str(v))


def normalized(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def assert_same_rows(spark_df, sql: str, folder: str):
    """The DataFrame and the SQL give the same multiset of rows (column order as listed)."""
    got = normalized(tuple(r) for r in spark_df.collect())
    con = duck(folder)
    want = normalized(con.execute(sql).fetchall())
    assert len(got) == len(want), f"{len(got)} rows, reference has {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first difference:\n got  {g}\n want {w}"
