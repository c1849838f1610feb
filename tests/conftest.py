"""Shared fixtures: one local Spark session, the test table folders, DuckDB."""

from __future__ import annotations

import os
import tempfile
from pathlib import Path

import duckdb
import pytest

from feedlake.session import build_session

TABLES = ["communities", "wall_pages", "posts", "change_records", "photo_links", "stored_images"]


def table_folder(name: str) -> str:
    """A folder of test tables below ``TEST_DATA_DIR``: ``sf0.001``, ``sf0.01``,
    ``sf0.1`` or ``odd`` (nulls, repeated rows and repeated keys)."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[8]", app_name="feedlake-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con
