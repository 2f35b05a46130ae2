"""Test error instance families (connected components) and origin ranks (weighted PageRank)."""

from collections import Counter, defaultdict
from itertools import count

import pytest

from logsluice.operators import graphs
from logsluice.operators.faults import error_instance_families
from logsluice.plans import errors
from tests.support import (
    assert_rows_equal,
    make_entries_df,
    entry,
    instance,
    make_log_file_rows,
    find_java_matches,
    reference_entries,
)


def test_long_chain_and_star_each_form_one_connected_component(spark):
    chain_edges = [f"{instance(n + 1)}<-{instance(n)}" for n in range(600)]
    star_edges = [f"{instance(n)}<-{instance(1300)}" for n in range(1000, 1300)]
    payloads_by_host = {
        "alpha": chain_edges[:300],
        "beta": chain_edges[300:] + star_edges,
        None: [instance(2000), star_edges[0]],
    }
    lines = [
        line
        for file_id, (host, payloads) in enumerate(payloads_by_host.items())
        for line in make_log_file_rows(
            [entry("12:00:00.000", message=payload) for payload in payloads],
            file_id,
            host,
        )
    ]
    expected = [
        *((instance(n), instance(0), 601, 2) for n in range(601)),
        *((instance(n), instance(1000), 301, 1) for n in range(1000, 1301)),
        (instance(2000), instance(2000), 1, 0),
    ]
    assert_rows_equal(error_instance_families(make_entries_df(spark, lines)), expected)


def reference_origin_rank(data_dir):
    occurrences_by_instance = defaultdict(list)
    for row, parsed in reference_entries(data_dir):
        if parsed.level == "ERROR" and row.host is not None and row.log_date:
            for match in find_java_matches(parsed.payload):
                occurrences_by_instance[match].append(
                    (row.log_date, parsed.tod_ms, row.host)
                )
    adjacency = {
        host: Counter()
        for occurrences in occurrences_by_instance.values()
        for *_, host in occurrences
    }
    for occurrences in occurrences_by_instance.values():
        origin = min(occurrences)[2]
        for host in {host for *_, host in occurrences} - {origin}:
            adjacency[host][origin] += 1

    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(20):
        next_scores = dict.fromkeys(adjacency, 0.15 / len(adjacency))
        for host, weights in adjacency.items():
            weights = weights or Counter(adjacency.keys())
            for target, weight in weights.items():
                next_scores[target] += 0.85 * scores[host] * weight / weights.total()
        scores = next_scores
    return scores.items()


@pytest.mark.parametrize("data", ["fleet_dir", "awkward_dir"])
def test_origin_ranks_match_reference_pagerank(spark, request, data):
    data_dir = request.getfixturevalue(data)
    assert_rows_equal(
        errors.error_origin_rank(spark, data_dir), reference_origin_rank(data_dir)
    )


def test_origin_ranks_are_unchanged_when_cluster_scales_down_mid_run(
    spark, awkward_dir, monkeypatch
):
    decreasing_salt_counts = count(16, -5)
    monkeypatch.setattr(
        graphs, "salt_count", lambda _: max(next(decreasing_salt_counts), 1)
    )
    assert_rows_equal(
        errors.error_origin_rank(spark, awkward_dir), reference_origin_rank(awkward_dir)
    )
