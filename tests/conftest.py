"""Shared fixtures: one local Spark session, the test data folder and DuckDB
views over the same tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from storelens.session import build_session, release_work_tables

TABLE_NAMES = ("shoppers", "catalog_products", "shop_orders", "order_lines", "web_sessions")


@pytest.fixture(scope="session")
def spark():
    session = build_session(master="local[*]", shuffle_partitions=8, extra={"spark.driver.memory": "8g"})
    if not session.sparkContext.getCheckpointDir() and not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="storelens-test-"))
    yield session
    release_work_tables(session)


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


def duck_views(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(path, name)}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck(sf001):
    return duck_views(sf001)
