from __future__ import annotations

import os
import shutil
from pathlib import Path

import pytest

from coverhouse.plans.dimensions import load_dimensions
from coverhouse.session import build_session
from coverhouse.sources.catalog import open_sources
from coverhouse.storage.table import Warehouse
from tests.made_up import TODAY, write_edge_case_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "3g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        # A time zone with daylight saving time exposes time-zone-dependent results.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def delivered(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture
def tables(tmp_path_factory):
    """Return a factory that writes a source directory from partial rows, keyed by table name."""
    return lambda **rows_by_table: write_tables(
        tmp_path_factory.mktemp("sources"), rows_by_table
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def one_policy_template(spark, tmp_path_factory) -> Path:
    rows_by_table = {
        "policyholders": [{"customer_id": 1}],
        "policies": [{"policy_id": "P", "customer_id": 1}],
    }
    sources = open_sources(
        spark, write_tables(tmp_path_factory.mktemp("sources"), rows_by_table)
    )
    template_dir = tmp_path_factory.mktemp("template")
    load_dimensions(Warehouse(spark, str(template_dir)), sources, calendar_around=TODAY)
    return template_dir


@pytest.fixture
def one_policy(warehouse, one_policy_template) -> Warehouse:
    """Return a warehouse seeded with the date dimension, customer 1 and their policy 'P'."""
    shutil.copytree(one_policy_template, warehouse.root)
    return warehouse


@pytest.fixture
def configure(spark):
    """Yield a function that overrides Spark session settings for one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def like_a_cluster(configure):
    """Disable partition coalescing and automatic broadcast joins to mimic plans for large data."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
