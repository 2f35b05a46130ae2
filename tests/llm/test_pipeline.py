"""Test the pipeline end to end on a corpus that exercises every stage and on an empty corpus."""

import random

import pytest

import corpus_pipeline
from logsluice.llm import queries
from logsluice.llm.tables import SCHEMAS
from logsluice.sources.workspace import materialize
from tests.llm.corpus import (
    plain_tokens,
    random_text,
    table,
    with_conflicting_columns,
    write_corpus,
)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    benchmark_item = random_text("item", 30)
    footer = random_text("footer", 60)
    texts = {n: f"{random_text(n, 100)}\n{random_text(-n - 1, 20)}" for n in range(100)}
    texts |= {
        n: f"{random_text(n, 60)} {' '.join(rng.sample(['zwerch', 'quoxy', 'vyxen'], 2))}"
        for n in range(100, 130)
    }
    texts |= {
        200: f"{random_text(200, 50)}\n{footer}",
        201: f"{random_text(201, 50)}\n{footer}",
        202: texts[1],
        203: texts[2].replace("\n", " ") + " more",
        204: f"{random_text(204, 50)} {benchmark_item} {random_text(205, 50)}",
        205: None,
        206: "",
        207: random_text("long", 100_000),
    }
    labels = [(n, None, int(n >= 100)) for n in range(125)]
    data_dir = write_corpus(tmp_path, labels=labels, benchmark=[(0, benchmark_item)])
    rows = [
        (n, text, None, ["web", "books", None][n % 3], text and len(text) or None)
        for n, text in texts.items()
    ]
    docs_df, remaining_ids = table(spark, [*rows, rows[5]], SCHEMAS["documents"]), [
        *texts,
        5,
    ]

    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES, [range(100, 130), [202], [203], [204]]
    ):
        docs_df = materialize(
            stage(
                spark,
                with_conflicting_columns(docs_df, "score", "before", "size"),
                data_dir,
            )
        )
        remaining_ids = [
            doc_id for doc_id in remaining_ids if doc_id not in removed_ids
        ]
        assert tuple(docs_df.columns) == corpus_pipeline.COLUMNS
        assert sorted(row.doc_id for row in docs_df.collect()) == sorted(remaining_ids)
    texts[201] = random_text(201, 50)
    assert all(
        row.text == texts[row.doc_id] and (row.n_chars or 0) == len(row.text or "")
        for row in docs_df.collect()
    )

    training_order = corpus_pipeline.mix_sources(
        spark, with_conflicting_columns(docs_df, "position"), data_dir
    ).collect()
    total_tokens = sum(
        len(plain_tokens(texts[doc_id])) for doc_id in set(remaining_ids)
    )
    assert sum(len(plain_tokens(row.text)) for row in training_order) == pytest.approx(
        1.5 * total_tokens, abs=2
    )
    assert training_order == sorted(training_order, key=lambda row: row.position)


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.deduplicated_lines,
        queries.nearest_embeddings,
        queries.near_duplicates,
        queries.benchmark_contamination,
        queries.personal_data,
        queries.toxicity_scores,
        queries.source_mix,
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, query):
    assert query(spark, write_corpus(tmp_path)).collect() == []
