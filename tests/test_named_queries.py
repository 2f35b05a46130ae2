"""Test the named queries against their reference SQL and on empty tables."""

import pytest

from logsluice.plans.catalog import named_queries
from logsluice.plans.sql import list_sql_queries
from tests.support import assert_rows_equal, run_reference_sql

QUERIES = named_queries()

# These queries return a row for every level, interval or hour, even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "estimate_level_distribution": 4,
    "forecast_hourly_levels": 192,
    "level_distribution_sheet": 57,
    "reconcile_level_counts": 4,
}


def assert_matches_reference_sql(spark, query_name, data_dir):
    expected_columns, expected_rows = run_reference_sql(query_name, data_dir)
    result_df = QUERIES[query_name](spark, data_dir)
    assert result_df.columns == expected_columns
    assert expected_rows
    assert_rows_equal(result_df, expected_rows)


@pytest.mark.parametrize("name", list_sql_queries())
def test_matches_reference_sql_on_fleet_logs(spark, fleet_dir, name):
    assert_matches_reference_sql(spark, name, fleet_dir)


@pytest.mark.parametrize("name", list_sql_queries())
def test_matches_reference_sql_on_edge_case_logs_across_many_tasks(
    spark, awkward_dir, many_tasks, name
):
    assert_matches_reference_sql(spark, name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_expected_row_count(spark, empty_dir, name):
    assert len(QUERIES[name](spark, empty_dir).collect()) == EMPTY_INPUT_ROW_COUNTS.get(
        name, 0
    )
