"""Test SetSketch properties and check near-duplicate groups against an all-pairs reference."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from logsluice.llm import near_dedup, queries
from logsluice.llm.near_dedup import SimilaritySettings, near_duplicate_groups
from logsluice.llm.setsketch import (
    JointLikelihood,
    compute_band_keys,
    build_shingle_sets,
    compute_sketches,
)
from logsluice.llm.tables import BROADCAST_LIMIT_OPTION
from tests.llm.corpus import (
    make_documents_df,
    plain_tokens,
    random_text,
    table,
    with_conflicting_columns,
    random_words,
)
from tests.support import assert_rows_equal, read_table


def reference_shingles(text, width):
    tokens = plain_tokens(text)
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def reference_similar_pairs(shingle_sets):
    pairs_with_sizes = (
        (a, b, len(shingle_sets[a]), len(shingle_sets[b]))
        for a, b in combinations(sorted(shingle_sets), 2)
    )
    candidates = (
        (a, b, m + n)
        for a, b, m, n in pairs_with_sizes
        if m and 5 * min(m, n) >= 4 * max(m, n)
    )
    return [
        (a, b)
        for a, b, total in candidates
        if 180 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * total
    ]


def reference_duplicate_groups(texts, width):
    shingle_sets = {
        doc_id: set(map(hash, reference_shingles(text, width)))
        for doc_id, text in texts.items()
    }
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b in reference_similar_pairs(shingle_sets):
        groups |= dict.fromkeys(merged := groups[a] | groups[b], merged)
    return [
        (doc_id, len(shingle_sets[doc_id]), min(groups[doc_id]))
        for doc_id in shingle_sets
    ]


def sketch_number_ranges(*ranges):
    return compute_sketches(
        build_shingle_sets(
            pa.array([" ".join(map(str, numbers)) for numbers in ranges]), 1
        ),
        128,
    )


def apply_random_edits(tokens, n_edits, rng):
    edited = list(tokens)
    for pos in rng.sample(range(len(edited)), n_edits):
        edited[pos] = rng.choice(["x", "y", f"z{rng.random()}"])
    return edited


def test_union_sketch_equals_elementwise_maximum():
    left, right, union, empty = sketch_number_ranges(
        range(500), range(300, 900), range(900), []
    )
    assert (np.maximum(left, right) == union).all() and not empty.any()


def test_joint_likelihood_outperforms_register_matching_without_false_negatives():
    starts = range(0, 400_000, 1000)
    left, right = (
        sketch_number_ranges(*(range(start, start + size) for start in starts))
        for size in (500, 400)
    )
    likelihood = JointLikelihood(left, right, np.full(400, 500), np.full(400, 400))
    assert (
        abs(likelihood.estimate() - 0.8).mean()
        < abs((left == right).mean(axis=1) - 0.8).mean()
        < 0.04
    )
    assert likelihood.evidence_against(0.8).max() < 5
    assert (
        compute_band_keys(left, 4) == compute_band_keys(right, 4)
    ).mean() == pytest.approx(0.8**4, abs=0.02)

    dissimilar = sketch_number_ranges(
        *(range(start + 250, start + 750) for start in starts)
    )
    likelihood = JointLikelihood(left, dissimilar, np.full(400, 500), np.full(400, 500))
    assert likelihood.estimate().mean() == pytest.approx(1 / 3, abs=0.01)
    assert likelihood.evidence_against(0.8).min() > 18


def test_grouping_handles_large_clusters_chains_borderline_pairs_and_edge_cases(
    spark, no_broadcasts
):
    rng = random.Random(1)
    base_words = random_words("crowd", 150)
    chain_words = random_words("chain", 400)
    numbers = [str(n) for n in range(104)]
    texts = [
        *(
            None,
            "",
            " \t\n",
            None,
            "Two Words",
            "two\x0bwords ",
            "two words three",
            "É one",
            "é one",
            "a\xa0b",
            "a b",
        ),
        *(" ".join(numbers[:count]) for count in (104, 84)),
        *(" ".join(reversed(numbers[:count])) for count in (104, 83)),
        *(
            " ".join(apply_random_edits(base_words, rng.randint(1, 6), rng))
            for _ in range(150)
        ),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)),
        *(
            f"{random_text('quoted', 80)} {random_text(n, rng.randint(5, 40))}"
            for n in range(100)
        ),
        *[random_text("copied", 30)] * 100,
        random_text("long", 200_000),
        random_text("long", 190_000),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, repeated=[0, 4, 20, 170]),
        "size",
        "digest",
        "component_id",
        "other_id",
    )
    expected = reference_duplicate_groups(dict(enumerate(texts)), 5)
    assert [row[2] for row in expected[:15]] == [
        0,
        1,
        2,
        3,
        4,
        4,
        6,
        7,
        8,
        9,
        10,
        11,
        11,
        13,
        14,
    ]
    assert_rows_equal(near_duplicate_groups(docs_df), expected)


def test_prefix_filter_keeps_similar_pairs_and_excludes_quotation_only_overlap(spark):
    rng = random.Random(2)
    base_words = random_words("crowd", 120)
    texts = [
        " ".join(
            apply_random_edits(
                base_words[: rng.randint(100, 120)], rng.randint(0, 4), rng
            )
        )
        for _ in range(80)
    ]
    texts += [f"{random_text('quoted', 80)} {random_text(n, 25)}" for n in range(300)]
    members_df = table(
        spark, [(n, n) for n in range(len(texts))], "doc_id BIGINT, component_id BIGINT"
    )
    candidates_df = near_dedup._generate_prefix_filter_pairs(
        make_documents_df(spark, texts, repeated=range(40)),
        members_df,
        SimilaritySettings(),
    )
    candidate_pairs = {tuple(sorted(row)) for row in candidates_df.collect()}
    similar_pairs = reference_similar_pairs(
        {n: reference_shingles(text, 5) for n, text in enumerate(texts)}
    )
    assert (
        similar_pairs
        and candidate_pairs >= set(similar_pairs)
        and max(map(max, candidate_pairs)) < 80
    )


def test_common_passage_is_shuffled_only_once(spark, no_broadcasts, shuffled):
    # Simulate a large corpus: common shingle counts fit the broadcast limit, but counts for all shared shingles do not.
    spark.conf.set(BROADCAST_LIMIT_OPTION, "20000")
    texts = [
        f"{random_text('quoted', 104)} {random_text(f'pair {n // 2}', 10)} {random_text(n, 40)}"
        for n in range(300)
    ]
    members_df = table(
        spark, [(n, n) for n in range(300)], "doc_id BIGINT, component_id BIGINT"
    )
    assert near_dedup._generate_prefix_filter_pairs(
        make_documents_df(spark, texts), members_df, SimilaritySettings()
    ).isEmpty()
    assert 0 < shuffled["rows"] < 1.1 * 300 * 150


@pytest.mark.parametrize("n_common_shingles", [1, 1_000])
def test_shared_shingle_counts_are_exact_regardless_of_common_shingle_limit(
    spark, monkeypatch, n_common_shingles
):
    monkeypatch.setattr(near_dedup, "_MAX_COMMON_SHINGLES", n_common_shingles)
    rows = [(n, n // 10, [-1, 100 + n // 10, 200 + n % 15]) for n in range(20)]
    rows += [rows[0], (None, 5, [-1]), (20, 6, []), (1, 0, [207])]
    expected = [
        (doc_id, component_id, len(shingles), shingle, len(component_ids))
        for doc_id, component_id, shingles in rows
        for shingle in shingles
        if len(
            set(
                component_ids := [
                    other_id
                    for _, other_id, other_shingles in rows
                    if shingle in other_shingles
                ]
            )
        )
        > 1
    ]
    shingles_df = table(
        spark, rows, "doc_id BIGINT, component_id BIGINT, shingles ARRAY<BIGINT>"
    )
    assert_rows_equal(near_dedup._find_shared_shingles(shingles_df), expected)


def test_rejects_invalid_settings():
    with pytest.raises(ValueError, match="min_percent"):
        SimilaritySettings(min_percent=0)


def test_corpus_near_duplicates_match_reference(spark, corpus_dir):
    expected = reference_duplicate_groups(
        {row.doc_id: row.text for row in read_table(corpus_dir, "documents")}, 4
    )
    assert_rows_equal(
        queries.near_duplicates(spark, corpus_dir),
        [(*row, row[0] == row[2]) for row in expected],
    )
