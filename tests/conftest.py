import os
from pathlib import Path

import pytest

from paceline.operators.pieces import CHUNK_ROWS_SETTING
from paceline.session import local_session
from paceline.sources.store import Warehouse
from tests.builders import write_tables


@pytest.fixture(scope="session")
def spark():
    """Provide a SparkSession in a non-UTC time zone to expose session time zone dependencies."""
    settings = {
        "spark.master": "local[*]",
        "spark.sql.session.timeZone": "America/St_Johns",
    }
    session = local_session(8, "4g", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture
def data_folder(spark, tmp_path_factory):
    """Provide a factory that writes tables to a new data directory and returns its path."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), **tables)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "out"))


@pytest.fixture
def small_pieces(spark):
    """Lower the chunk size so that sequences longer than 64 rows are treated as oversized."""
    spark.conf.set(CHUNK_ROWS_SETTING, "64")
    yield
    spark.conf.unset(CHUNK_ROWS_SETTING)


@pytest.fixture
def plain_shuffles(spark):
    """Disable automatic broadcast joins and partition coalescing to mimic large-table plans."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.maxMetadataStringLength": "999",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
