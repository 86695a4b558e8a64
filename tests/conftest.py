"""Shared fixtures: one local Spark session and DuckDB views of the tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["places", "search_pages", "snapshots", "attempts", "rating_pages", "rides",
          "asset_files", "blocklist", "thumb_fetches"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[*]")
               .appName("ridesnap-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.variant.allowDuplicateKeys", "true")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="ridesnap-test-ckpt-")
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def sf_dir():
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture()
def tmp_folder():
    return tempfile.mkdtemp(prefix="ridesnap-test-")


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(sf_dir):
    return duck_views(sf_dir)
