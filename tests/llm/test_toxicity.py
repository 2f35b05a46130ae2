"""Test the block-max index against dense cosine similarity and toxicity scores against held-out labels."""

import random

import numpy as np
import pytest

from logsluice.llm import queries
from logsluice.llm.blockmax import BlockMaxIndex
from logsluice.llm.toxicity import ToxicitySettings, score_toxicity
from tests.llm.corpus import (
    make_documents_df,
    random_text,
    table,
    with_conflicting_columns,
    random_words,
    write_corpus,
)
from tests.support import assert_rows_equal, read_table

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"
TOXIC_WORDS = ["zwerch", "quoxy", "vyxen", "jowly"]


def test_index_finds_exact_neighbours_and_skips_most_blocks():
    rng = np.random.default_rng(0)
    dense = rng.integers(1, 4, (6_000, 60)) * (rng.random((6_000, 60)) < 0.04)
    dense = dense / np.maximum(np.linalg.norm(dense, axis=1, keepdims=True), 1)
    index = BlockMaxIndex(*dense.nonzero(), dense[dense > 0], n_terms=60, block_size=16)
    for query in dense[:200]:
        terms = np.flatnonzero(query)
        cosines = sum(
            (dense[:, term] * query[term] for term in terms), np.zeros(len(dense))
        )
        expected = sorted(
            np.flatnonzero(cosines), key=lambda row: (-cosines[row], row)
        )[:5]
        rows, similarities = index.nearest(terms, query[terms], 5)
        assert list(rows) == expected and list(similarities) == list(cosines[expected])
    assert index.blocks_opened < 200 * 6_000 / 16 / 3


def test_classifies_held_out_documents_accurately_without_label_leakage(
    spark, corpus_dir, tmp_path
):
    labels = read_table(corpus_dir, "labels")
    scores = (
        queries.toxicity_scores(spark, corpus_dir).drop("cues", "neighbours").collect()
    )
    rows_by_id = {row.doc_id: row for row in scores}
    held_out = [
        (rows_by_id[label.doc_id], label.toxic)
        for label in labels
        if rows_by_id[label.doc_id].held_out
    ]
    assert np.mean([row.predicted for row, toxic in held_out if toxic]) >= 0.9
    assert np.mean([row.predicted for row, toxic in held_out if not toxic]) <= 0.03
    assert np.mean([(row.score - toxic) ** 2 for row, toxic in held_out]) < 0.02

    flipped_labels = [
        (label.doc_id, None, label.toxic ^ rows_by_id[label.doc_id].held_out)
        for label in labels
    ]
    text_only_docs = [
        (row.doc_id, row.text) for row in read_table(corpus_dir, "documents")
    ]
    rescored_df = queries.toxicity_scores(
        spark, write_corpus(tmp_path, documents=text_only_docs, labels=flipped_labels)
    )
    assert_rows_equal(rescored_df.drop("cues", "neighbours"), scores)


def test_small_model_scores_edge_case_rows_and_returns_evidence(spark, no_broadcasts):
    rng = random.Random(0)
    texts = [
        " ".join(random_words(n, 60) + rng.sample(TOXIC_WORDS, 2 * (n % 5 == 0)))
        for n in range(400)
    ]
    texts += [
        None,
        "",
        f"{random_text(0, 200_000)} zwerch",
        "You ZWERCHING quoxy!",
        "You ZWERCHING quoxy!",
    ]
    labels = [
        *((n, int(n % 5 == 0)) for n in range(400)),
        (0, 0),
        (400, None),
        (401, 7),
        (999, 1),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, repeated=[0, 403]), "toxic", "cues", "score"
    )
    rows = score_toxicity(
        docs_df,
        table(spark, labels, LABELS_SCHEMA),
        ToxicitySettings(max_examples=300, max_postings=200),
    ).collect()
    assert sorted(row.doc_id for row in rows if row.score > 0.5) == [
        0,
        *range(0, 400, 5),
        403,
        403,
        404,
    ]

    rows_by_id = {row.doc_id: row for row in rows}
    assert (
        rows_by_id[400][1:]
        == rows_by_id[401][1:]
        == (pytest.approx(0, abs=0.01), [], [])
        and rows_by_id[403][1:] == rows_by_id[404][1:]
    )
    assert set(rows_by_id[403].cues) == {"zwer*", "quoxy", "quox*"}
    assert all(
        neighbour.toxic and "quoxy" in texts[neighbour.doc_id]
        for neighbour in rows_by_id[403].neighbours
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.0), ([(0, 1)], 1.0)])
def test_returns_constant_score_for_empty_or_single_class_labels(
    spark, caplog, labels, score
):
    scored_df = score_toxicity(
        make_documents_df(spark, ["zwerch", None]), table(spark, labels, LABELS_SCHEMA)
    )
    assert_rows_equal(scored_df, [(0, score, [], []), (1, score, [], [])])
    assert "nothing to learn" in caplog.text
