import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from tests.support import settings


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "4g")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Past DST transitions in this zone skipped midnight, which exposes time-zone-dependent logic.
        .config("spark.sql.session.timeZone", "America/Sao_Paulo")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    """Return a data directory containing the edge-case tables from ``tests.awkward``."""
    data_dir = tmp_path_factory.mktemp("awkward")
    awkward.write_multi_file_tables(data_dir)
    return data_dir


@pytest.fixture
def at_scale(spark, monkeypatch):
    """Force small inputs through the large-input code paths: many range partitions, salted joins, sharded cells."""
    monkeypatch.setattr("balcao.operators.skew.BROADCAST_BYTES", -1)
    monkeypatch.setattr("balcao.operators.skew.ROWS_PER_LANE", 20)
    monkeypatch.setattr("balcao.operators.skew.MAX_LANES", 8)
    monkeypatch.setattr("balcao.learning.neighbors.CELL_VALUES", 128)
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    ):
        yield
