import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

from clinrisk import testing

TABLES = ("heart_records", "scoring_requests", "scoring_log", "patients", "admissions", "diagnoses_icd", "labevents",
          "chartevents", "d_items")


@pytest.fixture(scope="session")
def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        raise RuntimeError("set TEST_DATA_DIR to the folder holding sf0.001, sf0.01 and sf0.1")
    return root


@pytest.fixture(scope="session")
def sf001(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf0001(data_root) -> str:
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", scratch)
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture()
def scratch(spark) -> str:
    """A fresh folder for one test under the session's checkpoint root."""
    return tempfile.mkdtemp(prefix="t-", dir=spark.conf.get("spark.checkpoint.dir"))


@pytest.fixture(scope="session")
def duck(sf001):
    con = duckdb.connect()
    testing.duckdb_views(con, sf001, testing.table_names(sf001, TABLES))
    return con
