"""Test token targets against a water-filling reference and training positions against source schedules."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.errors import PySparkException

from logsluice.llm import queries
from logsluice.llm.curriculum import Curriculum
from tests.llm.corpus import (
    plain_tokens,
    random_text,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, read_table

DOCS_SCHEMA = "doc_id BIGINT, source STRING, text STRING"
SCHEDULES_SCHEMA = "source STRING, schedule ARRAY<DOUBLE>"


def reference_targets(token_counts):
    sorted_sources = sorted(token_counts, key=lambda source: (source is None, source))
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        rate = (1.5 * token_counts.total() - sum(targets.values())) / sum(
            weights.values()
        )
        capped_sources = [
            source
            for source in weights
            if rate * weights[source] > 2 * token_counts[source]
        ]
        if not capped_sources:
            return targets | {
                source: rate * weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * token_counts[source]
            del weights[source]


@pytest.fixture
def lopsided_dir(tmp_path):
    rng = random.Random(0)
    sources = ["b", "B", "é", "😀", "￿", "", None]
    rows = [
        (
            n,
            random_text(n, rng.randint(1, 30)),
            None,
            rng.choices(sources, [30, 9, 5, 3, 2, 1, 4])[0],
        )
        for n in range(400)
    ]
    rows += [
        (400, None, None, "only null"),
        (401, " \n", None, "b"),
        (402, "a\xa0b\x0bc", None, None),
    ]
    return write_corpus(tmp_path, documents=rows)


@pytest.mark.parametrize("data", ["corpus_dir", "lopsided_dir"])
def test_each_source_meets_token_target(spark, request, data):
    data_dir = request.getfixturevalue(data)
    docs = {row.doc_id: row for row in read_table(data_dir, "documents")}
    token_counts = Counter()
    sampled_counts = Counter()
    for doc in docs.values():
        token_counts[doc.source] += len(plain_tokens(doc.text))
    targets = reference_targets(token_counts)
    for row in queries.source_mix(spark, data_dir).collect():
        doc = docs.pop(row.doc_id)
        assert row[1:4] == (
            len(plain_tokens(doc.text)),
            token_counts[doc.source],
            pytest.approx(targets[doc.source]),
        )
        assert 0 <= row.taken <= 2 * row.size
        sampled_counts[doc.source] += row.taken
    assert not docs and sampled_counts == pytest.approx(targets, abs=0.5)


def test_training_order_follows_schedules_regardless_of_partitioning(
    spark, no_broadcasts
):
    schedules = {
        "fading": [4.0, 0.0],
        "late": [0.0, 0.0, 0.0, 6.0],
        None: [1.0],
        "unused": [0.0],
    }
    docs_df = table(
        spark,
        [
            (n, [*schedules, "unlisted"][n % 5], "word " * (1 + n % 7))
            for n in range(5_000)
        ],
        DOCS_SCHEMA,
    )
    schedules_df = table(spark, schedules.items(), SCHEDULES_SCHEMA)
    baseline, repartitioned = (
        Curriculum(df, schedules_df, volume=0.7, max_epochs=3)
        .training_order()
        .collect()
        for df in (
            docs_df,
            with_conflicting_columns(
                docs_df.union(docs_df).repartition(5), "size", "epoch", "position"
            ),
        )
    )
    assert baseline == repartitioned == sorted(baseline, key=lambda row: row.position)

    demands = {
        "fading": lambda t: 4 * t - 2 * t * t,
        "late": lambda t: 9 * max(t - 2 / 3, 0) ** 2,
        None: lambda t: t,
    }
    assert {row.source for row in baseline} == set(demands)
    for source, cumulative_demand in demands.items():
        for progress in np.linspace(0, 1, 21):
            sampled_tokens = sum(
                row.n_tokens
                for row in baseline
                if row.source == source and row.position <= progress
            )
            assert sampled_tokens == pytest.approx(
                cumulative_demand(progress) / 4 * 0.7 * 19_995, abs=4.5
            )


def test_last_sample_is_truncated_at_token_target(spark):
    docs_df = table(
        spark, [(1, "web", " one\n" + random_text(0, 199_999))], DOCS_SCHEMA
    )
    curriculum = Curriculum(
        docs_df,
        table(spark, [("web", [1.0])], SCHEDULES_SCHEMA),
        volume=1.5,
        max_epochs=2,
    )
    expected = [
        (" one\n" + random_text(0, count - 1), count) for count in (200_000, 100_000)
    ]
    assert_rows_equal(curriculum.training_order().select("text", "n_tokens"), expected)


def test_rejects_negative_weight(spark):
    with pytest.raises(PySparkException, match="0 or more"):
        Curriculum(
            table(spark, [(1, "web", "text")], DOCS_SCHEMA),
            table(spark, [("web", [1.0, -1.0])], SCHEDULES_SCHEMA),
        )
