import os
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from logsluice.session import build_session
from tests import awkward_data
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark():
    config = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.codegen.cache.maxEntries": "5000",
        # The test logs span this time zone's DST transition, which must not affect any result.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark options for the duration of one test."""
    original_values = {}

    def set_option(name, value):
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def many_tasks(configure):
    """Disable partition coalescing and automatic broadcast joins so small data is planned like large data."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def shuffled(monkeypatch):
    """Return a counter whose ``rows`` entry totals the records shuffled by a test's Parquet writes."""
    totals = Counter()
    original_write = DataFrameWriter.parquet

    def collect_shuffle_metrics(node):
        if node.nodeName() == "Exchange":
            totals["rows"] += node.metrics().apply("shuffleRecordsWritten").value()
        elif node.nodeName() == "AdaptiveSparkPlan":
            collect_shuffle_metrics(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            collect_shuffle_metrics(node.plan())
        for i in range(node.children().size()):
            collect_shuffle_metrics(node.children().apply(i))

    def write_with_metrics(writer, path):
        plan = writer._df._jdf.queryExecution().executedPlan()
        plan.execute().count()
        collect_shuffle_metrics(plan)
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_metrics)
    return totals


@pytest.fixture(scope="session")
def fleet_dir():
    """Return the data directory containing two weeks of fleet logs."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds the data folder sf0.01",
            returncode=2,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def awkward_tables():
    return awkward_data.build_tables()


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory, awkward_tables):
    """Return a data directory of edge cases: ties, boundary values, nulls, duplicates and malformed rows."""
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """Return a data directory of empty tables."""
    return write_tables(tmp_path_factory.mktemp("empty"), {})
