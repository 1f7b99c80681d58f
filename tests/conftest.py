"""One Spark session, one set of tables and at most one run of each job on them."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from functools import cache
from typing import NamedTuple

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from gazeloom.session import build_session
from tests.activity import event_log_settings, watched
from tests.odd_files import make_edge_case_files
from tests.odd_studies import make_edge_case_studies
from tests.odd_tables import make_edge_case_tables
from tests.support import get_test_data_dir, write_tables


class Run(NamedTuple):
    result: DataFrame
    out_dir: str


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        **event_log_settings(tmp_path_factory.mktemp("events")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def activity(spark):
    """``with activity() as done:`` tells afterwards what Spark did inside the block."""
    return lambda: watched(spark)


@pytest.fixture
def many_partitions(spark):
    """Make small tables behave like large ones: no broadcasts and no merging of partitions."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.files.maxPartitionBytes": "4m",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


@pytest.fixture(scope="session")
def tables() -> dict[str, list[dict]]:
    """The smallest supplied tables, together with rows that are built to be awkward."""
    awkward = {
        **make_edge_case_tables(seed=1),
        **make_edge_case_studies(seed=1),
        "lab_files": make_edge_case_files(),
    }
    folder = get_test_data_dir("sf0.001")
    return {
        name: pq.read_table(f"{folder}/{name}.parquet").to_pylist() + rows
        for name, rows in awkward.items()
    }


@pytest.fixture(scope="session")
def data_dir(tables, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("tables"), **tables)


@pytest.fixture(scope="session")
def run(spark, data_dir, tmp_path_factory) -> Callable[[Callable], Run]:
    @cache
    def once(job: Callable) -> Run:
        out_dir = str(tmp_path_factory.mktemp(job.__name__))
        writes = "out_dir" in inspect.signature(job).parameters
        return Run(
            job(spark, data_dir, out_dir) if writes else job(spark, data_dir), out_dir
        )

    return once
