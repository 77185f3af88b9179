"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import glob
import os
import tempfile

import duckdb
import pytest

from tessera.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    s = build_session(master="local[4]", shuffle_partitions=8,
                      extra_conf={"spark.checkpoint.dir": scratch, "spark.driver.memory": "6g"})
    s.sparkContext.setLogLevel("ERROR")
    yield s


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture()
def scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def duck_over(folder: str) -> duckdb.DuckDBPyConnection:
    """DuckDB with every table of ``folder`` as a view under its own name."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con
