"""Shared fixtures: one local Spark session, the test-data folder and DuckDB comparisons."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import Counter

import duckdb
import pytest
from pyspark.sql import SparkSession

FEEDS = [
    "click_lines",
    "click_batches",
    "cab_lines",
    "profit_lines",
    "person_lines",
    "place_lines",
    "word_lines",
    "keyed_values",
    "tick_lines",
    "number_lines",
]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="tidemark-test-ckpt-")
    session = (
        SparkSession.builder.master("local[8]")
        .appName("tidemark-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", checkpoints)
    yield session


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def sf0001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def rows_of_spark(df, columns=None):
    columns = columns or df.columns
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_sql(data_dir: str, sql: str):
    con = duck(data_dir)
    cur = con.execute(sql)
    return [tuple(_norm(v) for v in row) for row in cur.fetchall()], [d[0] for d in cur.description]


def assert_same_rows(df, data_dir: str, sql: str):
    """The Spark result and the SQL result hold the same multiset of rows (same columns)."""
    expected, names = rows_of_sql(data_dir, sql)
    assert list(df.columns) == names, (df.columns, names)
    got = rows_of_spark(df, names)
    ce, cg = Counter(expected), Counter(got)
    missing = ce - cg
    extra = cg - ce
    assert not missing and not extra, (
        f"{len(expected)} expected, {len(got)} got; missing {list(missing.items())[:5]}; "
        f"extra {list(extra.items())[:5]}"
    )
