"""Test MaxScore top-k search against brute-force scoring."""

import random

import duckdb
import numpy as np
import pytest

from logsluice.llm import queries
from logsluice.llm.maxscore import ShardIndex, top_k
from logsluice.sources.tables import table_path
from tests.llm.corpus import (
    to_arrow_table,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal

SCHEMA = "id BIGINT, terms ARRAY<BIGINT>, weights ARRAY<BIGINT>"


def random_sparse_vectors(count, weights, seed=0):
    rng = random.Random(seed)
    term_lists = (
        sorted(rng.sample(range(30), rng.randint(0, 6))) for _ in range(count)
    )
    return [
        (vector_id, terms, rng.choices(weights, k=len(terms)))
        for vector_id, terms in enumerate(term_lists)
    ]


def reference_top_k(query, vectors, k):
    weights = dict(zip(*query[1:]))
    scores = [
        (vector_id, sum(weights.get(term, 0) * weight for term, weight in zip(*vector)))
        for vector_id, *vector in vectors
    ]
    return sorted(scores, key=lambda pair: (-pair[1], pair[0]))[:k]


def run_reference_sql(data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW embeddings AS FROM '{table_path(data_dir, 'embeddings')}'"
        )
        return connection.sql(queries.NEAREST_EMBEDDINGS_SQL).fetchall()


@pytest.mark.parametrize(
    "weights", [[1], [-3, -1, 0, 1, 2], [-2, -1], [-(2**29), 2**29 - 1, 2**29]]
)
@pytest.mark.parametrize(("count", "k"), [(3, 5), (40, 20), (400, 3)])
def test_shard_search_handles_tied_zero_and_negative_scores(weights, count, k):
    vectors = random_sparse_vectors(count, weights)
    index = ShardIndex(to_arrow_table(vectors, SCHEMA))
    for query in random_sparse_vectors(60, [*weights, 1], seed=1):
        result = index.search(*(np.array(values, np.int64) for values in query[1:]), k)
        assert list(zip(*result)) == reference_top_k(query, vectors, k)


def test_search_avoids_full_postings_scan_for_common_low_weight_term():
    vectors = [(n, [0, 1 + n % 100], [1, 50 + n % 7]) for n in range(10_000)]
    index = ShardIndex(to_arrow_table(vectors, SCHEMA))
    result = index.search(np.array([0, 5]), np.array([1, 10]), 5)
    assert list(zip(*result)) == reference_top_k((None, [0, 5], [1, 10]), vectors, 5)
    assert index.postings_read < 150


def test_search_raises_on_int64_score_overflow():
    with pytest.raises(OverflowError):
        ShardIndex(to_arrow_table([(1, [0], [2**40])], SCHEMA)).search(
            np.array([0]), np.array([2**40]), 1
        )


def test_top_k_merged_across_shards_and_blocks_matches_reference(spark, many_tasks):
    vectors = random_sparse_vectors(300, [-2, -1, 1, 2]) + [
        (300, list(range(50_000)), [1] * 50_000)
    ]
    invalid_vectors = [(None, [1], [9]), (301, None, None), (302, [1, 2], [9, None])]
    vectors_df = with_conflicting_columns(
        table(spark, vectors + vectors[:50] + invalid_vectors, SCHEMA),
        "block",
        "shard",
        "score",
    )
    expected = [
        (query[0], rank, *hit)
        for query in vectors[::3]
        for rank, hit in enumerate(
            reference_top_k(
                query, [other for other in vectors if other is not query], 4
            ),
            1,
        )
    ]
    assert_rows_equal(
        top_k(
            vectors_df.filter("id % 3 = 0"),
            vectors_df,
            4,
            skip_own_id=True,
            part_postings=20_000,
        ),
        expected,
    )


def test_nearest_embeddings_match_reference_sql(spark, corpus_dir):
    assert_rows_equal(
        queries.nearest_embeddings(spark, corpus_dir), run_reference_sql(corpus_dir)
    )


def test_handles_edge_case_embeddings(spark, tmp_path):
    invalid_embeddings = [
        (50, None),
        (100, [0.5, None]),
        (3, [float("nan"), 1.0]),
        (4, [float("-inf"), 1.0]),
    ]
    data_dir = write_corpus(
        tmp_path,
        embeddings=[
            (0, [1.0, -0.001]),
            (-50, []),
            (1, [0.5]),
            (2, [-0.5, 1.0]),
            *invalid_embeddings,
        ],
    )
    expected = [
        (0, 1, 1, 32_768),
        (0, 2, -50, 0),
        (0, 3, 2, -33_024),
        *((-50, n + 1, n, 0) for n in range(3)),
    ]
    assert sorted(run_reference_sql(data_dir)) == sorted(expected)
    assert_rows_equal(queries.nearest_embeddings(spark, data_dir), expected)
