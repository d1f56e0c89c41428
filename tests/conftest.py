"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from carrel import Tables
from carrel.session import build_session
from tests.odd_snapshot import generate_edge_case_tables
from tests.support import JVM_TIME_ZONE, write_snapshot


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    temp_dir = tmp_path_factory.mktemp("spark")
    jvm_options = [
        # The tests run many tiny queries, so the optimizing JIT compiler costs more time than it saves.
        "-XX:TieredStopAtLevel=1",
        "-XX:ReservedCodeCacheSize=512m",
        f"-Duser.timezone={JVM_TIME_ZONE}",
        f"-Dderby.stream.error.file={temp_dir}/derby.log",
    ]
    spark_config = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": " ".join(jvm_options),
        "spark.buffer.pageSize": "1m",
        "spark.checkpoint.dir": f"{temp_dir}/shared",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": f"{temp_dir}/warehouse",
        # Results must not depend on the session time zone (this one observes DST) or the JVM time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("carrel-tests", spark_config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Return the directory containing the sample snapshots."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_folder(spark, tmp_path_factory):
    """Write a small snapshot of edge-case rows and return its path."""
    return write_snapshot(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def odd(spark, odd_folder):
    """Load the tables from the edge-case snapshot."""
    return Tables.from_parquet(spark, odd_folder)


@pytest.fixture
def tables_of(spark, tmp_path_factory):
    """Return a factory that builds ``Tables`` from lists of dicts. Omitted columns are null; omitted tables are empty."""
    return lambda **rows_by_table: Tables.from_parquet(
        spark,
        write_snapshot(tmp_path_factory.mktemp("tables"), **rows_by_table),
        validate=False,
    )
