"""Test benchmark contamination detection against a dynamic-programming edit distance reference."""

import random

from pyspark.sql.functions import col

from logsluice.llm import queries
from logsluice.llm.decontamination import (
    find_best_substring_match,
    drop_contaminated,
    find_leaks,
)
from tests.llm.corpus import (
    make_documents_df,
    plain_terms,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, read_table

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def reference_closest_match(pattern, text):
    column = list(range(len(pattern) + 1))
    best = (len(pattern), 0)
    for end, symbol in enumerate(text, 1):
        prev_column, column = column, [0]
        for i, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    prev_column[i] + (pattern_symbol != symbol),
                    prev_column[i + 1] + 1,
                    column[-1] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


def test_bit_parallel_edit_distance_matches_reference():
    rng = random.Random(0)
    for _ in range(300):
        pattern, text = (
            rng.choices(range(3), k=rng.randint(min_length, 90))
            for min_length in (1, 0)
        )
        assert find_best_substring_match(pattern, text) == reference_closest_match(
            pattern, text
        )


def test_finds_exactly_the_matches_within_edit_threshold(spark):
    rng, vocabulary = random.Random(1), list("abcdef")
    items = [rng.choices(vocabulary, k=rng.randint(4, 30)) for _ in range(12)]
    texts = []
    for item in items * 10:
        edited = list(item)
        for _ in range(rng.randint(0, len(item) // 3)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randint(0, 1)] = rng.choices(
                [*vocabulary, "other"], k=rng.randint(0, 1)
            )
        texts.append(
            [
                *rng.choices(vocabulary, k=rng.randint(0, 9)),
                *edited,
                *["tail"] * rng.randint(0, 1),
            ]
        )
    expected = [
        (doc_id, item_id, len(item), *best_match)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (best_match := reference_closest_match(item, text))[0] <= len(item) // 5
    ]
    benchmark_df = table(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    assert_rows_equal(
        find_leaks(
            make_documents_df(spark, list(map(" ".join, texts))),
            benchmark_df,
            block_bytes=150,
        ),
        expected,
    )


def test_handles_edge_case_documents_and_benchmark_items(spark, no_broadcasts):
    item = "Which river flows through Köln, and where does it end?"
    halves = "which river flows through köln", "and where does it end"
    texts = [
        None,
        "",
        f"WHICH  river—flows\nthrough KÖLN {halves[1]}",
        *halves,
        f"{random_text(0, 400_000)} {item}",
        "yes",
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, repeated=[2, 6]), "item_id", "edits"
    )
    leaks_df = find_leaks(
        docs_df,
        table(
            spark,
            [(1, item), (1, item), (2, None), (3, ""), (4, "Yes."), (5, "?!")],
            ITEMS_SCHEMA,
        ),
    )
    assert_rows_equal(leaks_df, [(2, 1, 10, 0, 10), (5, 1, 10, 0, 400_010)])
    assert_rows_equal(
        drop_contaminated(docs_df, leaks_df),
        [(n, texts[n], "clutter", "clutter") for n in (0, 1, 3, 4, 6, 6)],
    )
    assert_rows_equal(find_leaks(docs_df, table(spark, [], ITEMS_SCHEMA)), [])


def test_handles_invalid_utf8_and_duplicate_item_ids(spark):
    # Synthetic data: the first item ends with an invalid UTF-8 byte.
    encoded_texts = [
        b"one two three four five \xff",
        *(random_text(n, 10).encode() for n in range(3)),
    ]
    items_df = table(
        spark,
        [(7, encoded_text) for encoded_text in encoded_texts],
        "item_id BIGINT, text BINARY",
    )
    docs_df = make_documents_df(
        spark, ["one two three four five", random_text(2, 10), "clean"]
    )
    leaks_df = find_leaks(
        docs_df,
        items_df.withColumn("text", col("text").cast("string")),
        block_bytes=100,
    )
    assert_rows_equal(leaks_df, [(0, 7, 5, 0, 5), (1, 7, 10, 0, 10)])


def test_corpus_contamination_matches_reference(spark, corpus_dir):
    def normalize_and_pad(text):
        return f" {' '.join(plain_terms(text))} "

    items = [
        (row.item_id, normalize_and_pad(row.text))
        for row in read_table(corpus_dir, "benchmark")
    ]
    texts = {
        row.doc_id: normalize_and_pad(row.text)
        for row in read_table(corpus_dir, "documents")
    }
    rows = queries.benchmark_contamination(spark, corpus_dir).collect()
    expected = {
        doc_id: [item_id for item_id, item in items if item in text]
        for doc_id, text in texts.items()
    }
    assert {
        row.doc_id: [item.item_id for item in row["items"]] for row in rows
    } == expected
    assert (
        0 < sum(row.contaminated for row in rows) == sum(map(bool, expected.values()))
    )
