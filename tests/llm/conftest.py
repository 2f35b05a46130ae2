import pytest

from logsluice.llm.tables import BROADCAST_LIMIT_OPTION


@pytest.fixture(autouse=True)
def few_partitions(configure):
    configure("spark.sql.shuffle.partitions", "3")


@pytest.fixture
def no_broadcasts(spark, many_tasks):
    """Disable broadcasting of lookup tables to simulate a large corpus."""
    spark.conf.set(BROADCAST_LIMIT_OPTION, "-1")
    yield
    spark.conf.unset(BROADCAST_LIMIT_OPTION)


@pytest.fixture(scope="session")
def corpus_dir(fleet_dir):
    """Return the data directory containing 1,000 documents with labels, benchmark items, embeddings and pages."""
    return fleet_dir
