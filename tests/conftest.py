import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

LANDING_TABLES = ("movie_review", "log_reviews", "user_purchase", "purchase_csv", "us_regions", "region_changes")


def data_root() -> str:
    """Folder holding the sf0.001, sf0.01 and sf0.1 table folders (required, no default)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1")
    return root


def scale_dir(scale: str) -> str:
    return os.path.join(data_root(), scale)


@pytest.fixture(scope="session")
def scratch():
    return tempfile.mkdtemp(prefix="reviewhouse-tests-")


@pytest.fixture(scope="session")
def spark(scratch):
    session = (
        SparkSession.builder.master("local[4]")
        .appName("reviewhouse-tests")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", os.environ.get("TEST_SESSION_TIME_ZONE", "UTC"))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def small_dir():
    return scale_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return scale_dir("sf0.01")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with the landing tables of ``source_dir`` registered as views."""
    con = duckdb.connect()
    for t in LANDING_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def as_sorted_tuples(rows):
    return sorted((tuple(r) for r in rows), key=repr)
