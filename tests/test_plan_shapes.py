"""Tests for query plan properties that matter only at scale and are not visible in small result sets."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    format_string,
    greatest,
    lit,
    size,
    spark_partition_id,
    split,
    when,
)

from logsluice.models import template_miner
from logsluice.operators import file_order, skew
from logsluice.operators.blocks import deduplicate_lines, group_into_blocks
from logsluice.plans.catalog import named_queries

QUERIES = named_queries()

# Maximum shuffle count for each query that runs as a single plan with a single scan of the log lines.
SHUFFLE_COUNTS = {
    "parse_logs": 0,
    "validate_logs": 0,
    "level_tokens": 0,
    "assign_intervals": 0,
    "flag_matches": 0,
    "filter_pattern": 0,
    "filter_level": 0,
    "filter_time_range": 0,
    "level_message_counts": 1,
    "level_distribution_by_interval": 1,
    "pattern_instances": 1,
    "missed_matches": 1,
    "multi_pattern_scan": 1,
    "rolling_error_rate": 2,
    "error_streaks": 2,
    "clipped_error_baseline": 2,
    "log_time_bounds": 2,
    "assemble_multiline_entries": 4,
    "error_context_lines": 3,
    "exception_root_causes": 4,
}


def get_executed_plan(df, capsys):
    df.collect()
    df.explain()
    return capsys.readouterr().out.partition("== Initial Plan ==")[0]


@pytest.mark.parametrize("name", SHUFFLE_COUNTS)
def test_plan_has_one_scan_bounded_shuffles_and_no_python_udfs(
    spark, awkward_dir, many_tasks, capsys, name
):
    plan = get_executed_plan(QUERIES[name](spark, awkward_dir), capsys)
    assert plan.count("FileScan") == 1
    assert len(re.findall("- Exchange ", plan)) <= SHUFFLE_COUNTS[name]
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


def test_scan_prunes_columns_and_pushes_down_the_time_filter(
    spark, awkward_dir, capsys
):
    plan = get_executed_plan(
        QUERIES["level_distribution_by_interval"](spark, awkward_dir), capsys
    )
    assert "ReadSchema: struct<line:string>" in plan
    assert "GreaterThan(line,11:04:23.777), LessThan(line,15:48:08.258)" in plan


def get_shuffle_columns(df, capsys):
    """Return the input column names and partitioning of each shuffle in the executed plan."""
    df.collect()
    df.explain("formatted")
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    shuffles = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: (.*)", plan
    )
    return [
        (set(columns.split(", ")), partitioning) for columns, partitioning in shuffles
    ]


def test_shuffles_by_file_id_exclude_line_text(spark, awkward_dir, many_tasks, capsys):
    shuffles = get_shuffle_columns(
        QUERIES["assemble_multiline_entries"](spark, awkward_dir), capsys
    )
    file_shuffles = [
        columns
        for columns, partitioning in shuffles
        if re.match(r"hashpartitioning\(file_id, \d", partitioning)
    ]
    shuffled_columns = {
        name
        for columns in file_shuffles
        for name in columns
        if not name.startswith("_w")
    }
    assert shuffled_columns == {"file_id", "block", "piece_offset", "level", "has_head"}


def test_gaps_after_repair_does_not_materialize_or_shuffle_collected_text(
    spark, awkward_dir, many_tasks, capsys, monkeypatch
):
    materialized_dtypes = []
    monkeypatch.setattr(
        file_order,
        "materialize",
        lambda df: materialized_dtypes.extend(df.dtypes) or df,
    )
    result = QUERIES["gaps_after_repair"](spark, awkward_dir)
    assert {dtype for _, dtype in materialized_dtypes} == {"bigint"} and all(
        awkward_dir in path for path in result.inputFiles()
    )
    assert not any(
        "line" in columns for columns, _ in get_shuffle_columns(result, capsys)
    )
    assert "is_collected, true, text, null" in get_executed_plan(result, capsys)


def test_skew_aware_join_spreads_a_hot_key_across_tasks(spark, many_tasks):
    skewed = spark.range(20_000).withColumn(
        "key", greatest(col("id") - 16_999, lit(0)).cast("string")
    )
    key_counts = skewed.filter("id < 19500").groupBy("key").count()
    joined = skew.skew_aware_left_join(skewed, key_counts, "key", "count", ["id"]).toDF(
        "id", "key", "size"
    )
    assert dict(joined.groupBy("size").count().collect()) == {
        17_000: 17_000,
        1: 2_500,
        None: 500,
    }
    assert (
        max(
            row[1]
            for row in joined.groupBy(spark_partition_id()).agg(count("size")).collect()
        )
        < 4_000
    )


def test_large_files_and_heavy_duplication_do_not_cause_task_skew(spark, many_tasks):
    offset = when(col("id") % 3 > 0, col("id") * 1000).otherwise(0)
    lines = spark.range(90_000).select(
        lit(1).alias("file_id"), offset.alias("byte_offset"), lit("x").alias("line")
    )
    assert group_into_blocks(lines, ["line"]).agg(F.max(size("rows"))).first()[0] < 400
    rows_per_task = [
        row[1]
        for row in deduplicate_lines(lines)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(rows_per_task) == 60_001 and max(rows_per_task) < 15_000


def test_group_aggregates_spread_a_hot_key_across_tasks(spark, many_tasks, monkeypatch):
    monkeypatch.setattr(skew, "salt_count", lambda _: 64)
    skewed = spark.range(9_000).withColumn("key", greatest(col("id") - 7_999, lit(0)))
    joined = skew.with_group_aggregates(
        skewed, "key", ["id"], count("id").alias("size")
    )
    assert dict(joined.groupBy("size").count().collect()) == {8_000: 8_000, 1: 1_000}
    assert (
        max(row[1] for row in joined.groupBy(spark_partition_id()).count().collect())
        < 3_000
    )


def count_shuffled_rows(node):
    """Return the total number of shuffle records written by an executed plan."""
    n_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    return n_written + sum(
        count_shuffled_rows(node.children().apply(n))
        for n in range(node.children().size())
    )


def test_assigning_templates_does_not_shuffle_common_words_or_ids(
    spark, many_tasks, configure
):
    message_format = " ".join(f"word{n} id{n}-%1$d" for n in range(20))
    messages = spark.range(2_000).select(
        lit(1), "id", split(format_string(message_format, "id"), " ")
    )
    messages = messages.toDF("file_id", "byte_offset", "words")
    model = template_miner.fit_template_model(messages)
    configure("spark.sql.adaptive.enabled", "false")
    assigned = template_miner.assign_templates(messages, model)
    assert [row.template for row in assigned.collect()] == [
        " ".join(f"word{n} <*>" for n in range(20))
    ] * 2_000
    assert (
        0
        < count_shuffled_rows(assigned._jdf.queryExecution().executedPlan())
        < 3 * 2_000
    )
