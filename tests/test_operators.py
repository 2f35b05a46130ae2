"""Compare operators with hand-computed values, and with Python references where SQL cannot express the logic."""

from collections import Counter, defaultdict
from datetime import timedelta
from fractions import Fraction
from statistics import mean, pstdev, pvariance

import pytest

from logsluice import STANDARD
from logsluice.jobs.watchlist import scan_watchlist
from logsluice.operators import (
    estimates,
    file_order,
    intervals,
    levels,
    multiline,
    skew,
    templates,
    trends,
)
from logsluice.operators import matches as match_reports
from logsluice.plans import errors, summaries
from logsluice.plans.inputs import load_entries, load_lines
from logsluice.sources.tables import load_table
from tests import golden
from tests.support import (
    DAY,
    HIT,
    assert_rows_equal,
    make_entries_df,
    entry,
    make_log_file_rows,
    find_java_matches,
    reference_entries,
    read_table,
    run_reference_sql,
    utf16_length,
)


@pytest.fixture
def entries(spark):
    return make_entries_df(spark, make_log_file_rows(golden.LOG_LINES))


def test_messages_and_instances_are_counted_per_level(entries):
    counts = [("DEBUG", 1), ("ERROR", 7), ("INFO", 2), ("TRACE", 1), ("WARN", 3)]
    assert_rows_equal(levels.level_message_counts(entries), counts)
    instances = [
        ("ERROR", HIT, 6),
        ("ERROR", f"{HIT}Z9w", 1),
        ("INFO", HIT, 1),
        ("TRACE", HIT, 1),
        ("WARN", HIT, 2),
    ]
    assert_rows_equal(match_reports.pattern_instances(entries), instances)


def test_match_length_takes_precedence_over_payload_length(entries):
    expected = [
        ("ERROR", 18, 18),
        ("INFO", 15, 19),
        ("TRACE", 15, 15),
        ("WARN", 15, 15),
    ]
    assert_rows_equal(match_reports.longest_match_message(entries), expected)


def test_intervals_are_ranked_by_error_count_then_start_time(entries):
    expected = [
        (0, "11:04:23.777 - 11:09:23.777", 2, 1),
        (-2, "10:54:23.777 - 10:59:23.777", 1, 2),
    ]
    assert_rows_equal(
        intervals.top_error_intervals(entries, STANDARD, limit=2), expected
    )


def test_time_range_is_bucketed_into_equal_intervals(entries):
    expected = [
        (0, "ERROR", 1, 1),
        (0, "INFO", 1, 1),
        (1, "ERROR", 1, 1),
        (2, "ERROR", 1, 1),
        (3, "DEBUG", 1, 0),
        (3, "INFO", 1, 0),
        (3, "TRACE", 1, 1),
        (3, "WARN", 1, 0),
        (56, "WARN", 1, 1),
    ]
    assert_rows_equal(
        intervals.level_distribution_by_interval(entries, STANDARD).drop(
            "interval_label"
        ),
        expected,
    )


def test_very_long_messages_are_fully_masked(spark):
    long_line = entry("12:00:00.000", message="dump " + "x1 " * 200_000 + "ends " + HIT)
    masked = templates.message_templates(
        make_entries_df(spark, make_log_file_rows([long_line]))
    )
    assert_rows_equal(masked, [("ERROR", "dump <*> ends <*>", 1, 1)])


@pytest.mark.parametrize("block_bytes", [1, 150])
def test_results_are_independent_of_block_size(spark, awkward_dir, block_bytes):
    lines = load_lines(spark, awkward_dir)
    files = load_table(spark, awkward_dir, "log_files")
    results = {
        "log_time_bounds": file_order.log_time_bounds(
            load_entries(spark, awkward_dir), STANDARD, block_bytes
        ),
        "collection_gaps": file_order.collection_gaps(lines, files, block_bytes),
        "error_context_lines": file_order.error_context_lines(
            lines, block_bytes=block_bytes
        ),
        "assemble_multiline_entries": multiline.assemble_multiline_entries(
            lines, block_bytes
        ),
        "exception_root_causes": multiline.exception_root_causes(lines, block_bytes),
    }
    for name, result in results.items():
        assert_rows_equal(result, run_reference_sql(name, awkward_dir)[1])


def reference_watchlist(data_dir, unusable):
    hits = defaultdict(list)
    for pattern_id, _, regex in read_table(data_dir, "search_patterns"):
        for _, parsed in (
            reference_entries(data_dir) if pattern_id not in unusable else []
        ):
            if find_java_matches(parsed.payload, regex):
                hits[pattern_id, parsed.level].append(parsed)
    for key, lines in hits.items():
        n_in_range = sum(
            STANDARD.start_ms < parsed.tod_ms < STANDARD.end_ms for parsed in lines
        )
        yield (
            *key,
            len(lines),
            n_in_range,
            max(utf16_length(parsed.payload) for parsed in lines),
        )


def test_watchlist_matches_are_counted(spark, fleet_dir):
    assert_rows_equal(
        summaries.multi_pattern_scan(spark, fleet_dir),
        reference_watchlist(fleet_dir, unusable={11, 12}),
    )


def test_invalid_patterns_are_reported_without_failing_the_scan(spark, awkward_dir):
    watchlist = load_table(spark, awkward_dir, "search_patterns")
    scan = scan_watchlist(
        load_entries(spark, awkward_dir), watchlist, STANDARD, per_scan=4
    )
    assert_rows_equal(scan.hits, reference_watchlist(awkward_dir, unusable={7, 8}))
    assert set(scan.unusable) == {7, 8} and "Unclosed group" in scan.unusable[7]


def reference_baseline(counts):
    inliers = list(map(Fraction, counts))
    while True:
        mean_count, variance = mean(inliers), pvariance(inliers)
        remaining = [
            count
            for count in inliers
            if count <= mean_count or (count - mean_count) ** 2 <= 9 * variance
        ]
        if len(remaining) == len(inliers):
            return len(counts), len(inliers), float(mean_count), pstdev(inliers)
        inliers = remaining


@pytest.mark.parametrize("data", ["fleet_dir", "awkward_dir"])
def test_baseline_matches_iterative_sigma_clipping(spark, request, data):
    data_dir = request.getfixturevalue(data)
    hourly_errors = defaultdict(Counter)
    for row, parsed in reference_entries(data_dir):
        if row.host is not None and row.log_date:
            hourly_errors[row.host][row.log_date, parsed.tod_ms // 3_600_000] += (
                parsed.level == "ERROR"
            )
    expected = [
        (host, *reference_baseline(counts.values()))
        for host, counts in hourly_errors.items()
    ]
    assert_rows_equal(errors.clipped_error_baseline(spark, data_dir), expected)


def test_clipping_runs_to_convergence_and_keeps_values_at_exactly_three_sigma(spark):
    hourly_errors = {
        "cascade": [0, 1] * 12 + [6, 20, 70, 250, 900],
        "on the line": [0] * 9 + [7],
        "single": [3],
    }
    lines = []
    for host, counts in hourly_errors.items():
        for hour, count in enumerate(counts):
            time = f"{hour % 24:02}:30:00.000"
            texts = [entry(time, "INFO")] + [entry(time)] * count
            lines += make_log_file_rows(
                texts, len(lines), host, DAY + timedelta(hour // 24)
            )
    expected = [
        (host, *reference_baseline(counts)) for host, counts in hourly_errors.items()
    ]
    assert [row[2] for row in expected] == [24, 10, 1]
    assert_rows_equal(
        trends.clipped_error_baseline(make_entries_df(spark, lines)), expected
    )


def test_levels_beyond_the_broadcast_limit_are_still_ranked_and_sampled(
    spark, awkward_dir, monkeypatch
):
    entries = load_entries(spark, awkward_dir)
    sample = estimates.sample_lines_per_level(entries, size=5).collect()
    monkeypatch.setattr(skew, "_MAX_BROADCAST_GROUPS", 1)
    assert_rows_equal(estimates.sample_lines_per_level(entries, size=5), sample)
    longest = match_reports.longest_messages_per_level(entries)
    assert_rows_equal(
        longest, run_reference_sql("longest_messages_per_level", awkward_dir)[1]
    )
