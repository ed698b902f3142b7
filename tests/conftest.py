"""Shared fixtures: one local Spark session and DuckDB views over the sf0.01 tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from matchframe.session import build_session
from matchframe.sources.tables import TABLES, table_path

DATA_DIR = os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="matchframe-tests-")
    session = build_session(
        "matchframe-tests", master="local[4]", shuffle_partitions=8,
        extra_conf={"spark.checkpoint.dir": os.path.join(scratch, "checkpoints"),
                    "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def root():
    return os.path.join(DATA_DIR, "sf0.01")


@pytest.fixture(scope="session")
def odd_root():
    return os.path.join(DATA_DIR, "odd")


def duck_for(folder: str):
    con = duckdb.connect()
    for name in TABLES:
        path = table_path(folder, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


@pytest.fixture(scope="session")
def duck(root):
    return duck_for(root)


@pytest.fixture(scope="session")
def odd_duck(odd_root):
    return duck_for(odd_root)


@pytest.fixture()
def scratch_dir():
    return tempfile.mkdtemp(prefix="matchframe-run-")
