"""Test sketch-based and sample-based estimates against exact counts."""

from collections import Counter, defaultdict
from math import sqrt

import pytest

from logsluice import STANDARD
from logsluice.operators import estimates
from logsluice.plans import previews
from logsluice.settings import LEVELS
from tests.support import (
    make_entries_df,
    entry,
    instance,
    make_log_file_rows,
    find_java_matches,
    reference_entries,
    utf16_length,
)


@pytest.fixture(params=["fleet_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    matches_by_group = defaultdict(list)
    for row, parsed in reference_entries(data_dir):
        if (
            row.log_date
            and parsed.level in LEVELS
            and find_java_matches(parsed.payload)
        ):
            matches_by_group[row.log_date, parsed.level] += find_java_matches(
                parsed.payload
            )
            matches_by_group[None, parsed.level] += find_java_matches(parsed.payload)
    rows = previews.approx_distinct_instances(spark, data_dir).collect()
    assert len(rows) == len(matches_by_group)
    for day, level, n_instances, approx_distinct in rows:
        assert n_instances == len(matches_by_group[day, level])
        assert approx_distinct == pytest.approx(
            len(set(matches_by_group[day, level])), rel=0.05, abs=2
        )


def assert_frequency_estimates(result_df, exact_counts):
    rows = result_df.collect()
    total = exact_counts.total()
    assert {match for match, n in exact_counts.items() if n >= 0.002 * total} <= {
        row.instance for row in rows
    }
    for row in rows:
        assert row.n_total == total
        assert exact_counts[row.instance] >= 0.001 * total
        assert abs(row.approx_n - exact_counts[row.instance]) <= 0.001 * total


def test_finds_frequent_instances(spark, data_dir):
    exact_counts = Counter(
        match
        for _, parsed in reference_entries(data_dir)
        for match in find_java_matches(parsed.payload)
    )
    assert_frequency_estimates(
        previews.approx_frequent_instances(spark, data_dir), exact_counts
    )


def test_finds_frequent_instances_when_cardinality_exceeds_sketch_capacity(spark):
    rare_instances = [
        [instance(10 + 500 * line_index + n) for n in range(499)]
        for line_index in range(400)
    ]
    matches_by_line = [
        [instance(0), *rare[:-1], instance(1) if n < 199 else rare[-1]]
        for n, rare in enumerate(rare_instances)
    ]
    lines = make_log_file_rows(
        [
            entry("12:00:00.000", message="/".join(matches))
            for matches in matches_by_line
        ]
    )
    exact_counts = Counter(match for matches in matches_by_line for match in matches)
    assert exact_counts[instance(0)] == 0.002 * exact_counts.total()
    assert_frequency_estimates(
        estimates.approx_frequent_instances(make_entries_df(spark, lines)), exact_counts
    )


def test_payload_length_quantiles_have_correct_ranks(spark, data_dir):
    lengths = defaultdict(list)
    for _, parsed in reference_entries(data_dir):
        if find_java_matches(parsed.payload):
            lengths[parsed.level].append(utf16_length(parsed.payload))
    rows = previews.approx_payload_length_quantiles(spark, data_dir).collect()
    assert len(rows) == len(lengths)
    for level, n_hits, *quantiles, max_len in rows:
        assert (n_hits, max_len) == (len(lengths[level]), max(lengths[level]))
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            n_below = sum(length < quantile for length in lengths[level])
            assert (
                n_below / n_hits
                < probability
                <= (n_below + lengths[level].count(quantile)) / n_hits
            )


def test_estimated_level_distribution_is_close_to_exact_counts(spark, data_dir):
    exact_counts = Counter(
        parsed.level
        for _, parsed in reference_entries(data_dir)
        if find_java_matches(parsed.payload)
        and STANDARD.start_ms < parsed.tod_ms < STANDARD.end_ms
    )
    rows = previews.estimate_level_distribution(spark, data_dir).collect()
    assert sorted(row.level for row in rows) == sorted(LEVELS)
    for level, n_sampled, approx_n, std_error in rows:
        assert (approx_n, std_error) == (10 * n_sampled, sqrt(90 * n_sampled))
        assert abs(approx_n - exact_counts[level]) <= 50 + 15 * sqrt(
            exact_counts[level]
        )


def test_stratified_samples_have_expected_size_and_are_uniform(spark, data_dir):
    population = defaultdict(dict)
    sampled_keys = defaultdict(list)
    for row, parsed in reference_entries(data_dir):
        population[parsed.level][row.file_id, row.byte_offset, row.line] = (
            parsed.tod_ms,
            row.file_id,
        )
    for file_id, byte_offset, level, line, n_level in previews.sample_lines_per_level(
        spark, data_dir
    ).collect():
        assert n_level == len(population[level])
        sampled_keys[level].append((file_id, byte_offset, line))

    for level, lines in population.items():
        assert (
            len(set(sampled_keys[level]))
            == len(sampled_keys[level])
            == min(200, len(lines))
        )
        for sample_values, population_values in zip(
            zip(*(lines[key] for key in sampled_keys[level])), zip(*lines.values())
        ):
            for threshold in sample_values:
                cdfs = [
                    sum(value <= threshold for value in values) / len(values)
                    for values in (sample_values, population_values)
                ]
                assert abs(cdfs[0] - cdfs[1]) <= 0.2
