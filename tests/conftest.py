"""Shared fixtures for the Spark session and test input data."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from meterhouse.operators import joins
from meterhouse.session import build_session
from meterhouse.sources.warehouse import Warehouse
from tests.samples import write_edge_case_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with DST to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(spark_dir / "catalog"),
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.ui.explainMode": "simple",
        "spark.log.level": "OFF",
    }
    session = build_session("local[*]", spark_conf)
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(str(spark_dir / "checkpoints"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_folder() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            pytrace=False,
        )
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_inputs(data_folder) -> str:
    return os.path.join(data_folder, "sf0.001")


@pytest.fixture(scope="session")
def inputs(data_folder, tmp_path_factory) -> str:
    """Return the path to the medium dataset with extra nulls, duplicates and edge-case rows."""
    input_dir = tmp_path_factory.mktemp("inputs")
    write_edge_case_inputs(os.path.join(data_folder, "sf0.01"), input_dir)
    return str(input_dir)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request, monkeypatch) -> None:
    """Run a test twice: with the default broadcast threshold, and with salted joins forced."""
    if request.param == "salted":
        monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)


@pytest.fixture
def uncoalesced(spark) -> Iterator[None]:
    """Disable AQE coalescing so that small shuffles use all partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
