"""Shared fixtures: one local Spark session, the test-data folder and a DuckDB oracle."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
import time

import pytest

from shelfscan.session import build_session

# Python renders collected timestamps in the process time zone; compare in UTC.
os.environ["TZ"] = "UTC"
time.tzset()

TABLE_NAMES = [
    "book_observations", "crawl_frontier", "product_pages", "listing_pages", "ai_responses",
    "book_categories", "purchase_ledger", "owned_books", "market_insights", "site_configs",
]


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        "local[8]", "shelfscan-tests",
        **{"spark.sql.shuffle.partitions": "8",
           "spark.checkpoint.dir": tempfile.mkdtemp(prefix="run-", dir="/tmp"),
           "spark.driver.memory": "8g"})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def normalize_rows(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=repr)


def duckdb_rows(root: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLE_NAMES:
        path = f"{root}/{name}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


@pytest.fixture(scope="session")
def oracle():
    """Compare a Spark DataFrame with DuckDB's answer to the same query in SQL, as multisets."""

    def check(df, root: str, sql: str):
        cols, expected = duckdb_rows(root, sql)
        got = df.collect()
        assert list(df.columns) == cols, (df.columns, cols)
        a, b = normalize_rows(got), normalize_rows(expected)
        if a != b:
            missing = [r for r in b if r not in a][:5]
            extra = [r for r in a if r not in b][:5]
            raise AssertionError(f"{len(a)} vs {len(b)} rows; missing {missing}; extra {extra}")
        return len(a)

    return check
