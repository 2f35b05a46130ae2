"""Compare salted joins on hot keys with unsalted joins, by result and by largest partition size."""

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from logsluice.operators.skew import HotKeyDetector
from tests.support import assert_rows_equal

N_ROWS = 6_000


@pytest.fixture
def rows(spark):
    """Return the skewed left side: half the rows have key 0, a quarter a null key, and the rest unique keys."""
    return spark.range(N_ROWS).withColumn(
        "key", expr("CASE WHEN id % 2 = 0 THEN 0 WHEN id % 4 = 1 THEN id END")
    )


@pytest.fixture
def facts(spark):
    """Return the right side: two rows for each join key below N_ROWS / 2."""
    return spark.range(N_ROWS).selectExpr("id DIV 2 AS key", "id AS fact")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(rows, facts, many_tasks, how):
    salted = HotKeyDetector(rows.filter("id < 500"), "key").join(rows, facts, "id", how)
    unsalted = rows.join(facts, "key", how)
    assert salted.columns == unsalted.columns
    assert_rows_equal(salted, [tuple(row) for row in unsalted.collect()])


def test_salting_spreads_a_hot_key_across_tasks(rows, facts, many_tasks, configure):
    def get_max_partition_size(df):
        return max(
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        )

    configure("spark.sql.shuffle.partitions", "40")
    assert get_max_partition_size(rows.join(facts, "key", "left")) >= N_ROWS
    assert (
        get_max_partition_size(
            HotKeyDetector(rows, "key").join(rows, facts, "id", "left")
        )
        < N_ROWS / 4
    )


def test_empty_input_returns_no_rows(rows, facts):
    assert_rows_equal(
        HotKeyDetector(rows.limit(0), "key").join(rows.limit(0), facts, "id"), []
    )


def test_mismatched_join_key_types_are_rejected(rows, facts):
    with pytest.raises(TypeError, match="same types"):
        HotKeyDetector(rows, "key").join(
            rows, facts.withColumn("key", col("key").cast("int")), "id"
        )
