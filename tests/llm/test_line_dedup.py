"""Test the suffix array and duplicate line run removal against brute-force references."""

import random
from collections import Counter
from os.path import commonprefix

import pytest

from logsluice.llm import queries
from logsluice.llm.line_dedup import MIN_CHARS, remove_line_runs, repeated_runs
from logsluice.llm.suffix_array import find_longest_repeats, build_suffix_array
from tests.llm.corpus import (
    make_documents_df,
    random_text,
    table,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, read_table


def reference_duplicate_runs(texts, min_chars):
    """Return each maximal run of duplicate lines as (doc_id, first line, last line)."""
    seen_suffixes, runs = {}, []
    doc_freq = Counter(
        line
        for text in texts.values()
        for line in set(map(str.strip, (text or "").split("\n")))
    )
    for doc_id, text in sorted(texts.items()):
        non_blank = [
            (line_no, line.strip())
            for line_no, line in enumerate((text or "").split("\n"))
            if line.strip()
        ]
        lines, max_end = [line for _, line in non_blank], 0
        for start, line in enumerate(lines):
            prior_suffixes = seen_suffixes.setdefault(line, [])
            end = start + max(
                (
                    len(commonprefix([lines[start:], suffix]))
                    for suffix in prior_suffixes
                ),
                default=0,
            )
            prior_suffixes.append(lines[start:])
            if sum(map(len, lines[start:end])) < min_chars:
                end = next(
                    (i for i in range(start, end) if doc_freq[lines[i]] == 1), end
                )
            if end > max(start, max_end):
                runs.append((doc_id, non_blank[start][0], non_blank[end - 1][0]))
                max_end = end
    return runs


def reference_remove_runs(texts, runs):
    lines_to_remove = {
        (doc_id, line_no)
        for doc_id, first, last in runs
        for line_no in range(first, last + 1)
    }
    return {
        doc_id: text
        and "\n".join(
            line
            for n, line in enumerate(text.split("\n"))
            if (doc_id, n) not in lines_to_remove
        )
        for doc_id, text in texts.items()
    }


@pytest.mark.parametrize(("first_width", "block_size"), [(1, 5), (8, 100_000)])
def test_suffix_order_lcp_and_longest_repeats_match_reference(
    spark, no_broadcasts, first_width, block_size
):
    rng = random.Random(first_width)
    segments = [
        (n // 2, n % 2 * 50, rng.choices([0, 1, 2], [6, 3, 1], k=rng.randint(1, 14)))
        for n in range(70)
    ]
    segments += [
        (90, 0, [0] * 15),
        (91, 3, [0, 1] * 7),
        (92, 0, [0, 1] * 7),
        (-1, 0, [7]),
    ]
    suffixes = sorted(
        (symbols[offset:], doc_id, start + offset)
        for doc_id, start, symbols in segments
        for offset in range(len(symbols))
    )
    suffix_array_df = build_suffix_array(
        table(spark, segments, "doc_id BIGINT, start INT, symbols ARRAY<BIGINT>"),
        first_width,
    )
    suffix_by_key = {tuple(key): suffix for suffix, *key in suffixes}
    rows = suffix_array_df.orderBy("place").collect()
    ordered_suffixes = [suffix_by_key.pop((row.doc_id, row.position)) for row in rows]
    assert ordered_suffixes == [suffix for suffix, *_ in suffixes]
    adjacent_pairs = enumerate(zip(ordered_suffixes, [[], *ordered_suffixes]), 1)
    assert [(row.place, row.lcp) for row in rows] == [
        (rank, len(commonprefix(pair))) for rank, pair in adjacent_pairs
    ]

    repeats = {
        (row.doc_id, row.position): row
        for row in find_longest_repeats(suffix_array_df, block_size).collect()
    }
    for suffix, *key in suffixes:
        matches = [
            (len(commonprefix([suffix, other])), doc_id)
            for other, doc_id, pos in suffixes
            if [doc_id, pos] < key
        ]
        max_lcp, row = max(matches, default=[0])[0], repeats.get(tuple(key))
        assert (row.length if row else 0) == max_lcp
        assert row is None or (max_lcp, row.source_doc_id) in matches


def test_removes_later_duplicates_and_preserves_other_lines(spark, no_broadcasts):
    a, b, c = (random_text(seed, 15) for seed in range(3))
    texts = [
        f"{a}\n}}\n{b}\nown line 0",
        f"own line 1\n}}\nown line 2\n\n  {a}\r\n\n}}\n{b}\n\nown line 3",
        f"{a}\n}}\n{b}\nown line 0",
        f"{c}\nown line 4\n{c}\n{c}",
        "\n".join(f"item {n}" for n in range(12)),
        "\n".join(f"item {n}" for n in range(-1, 13)),
        None,
        "",
        " \n\n",
        "😀 alone",
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, repeated=[0, 1, 9]),
        "line_numbers",
        "position",
        "runs",
    )
    runs_df = repeated_runs(docs_df)
    expected_runs = [
        (1, 1, 1, 0),
        (1, 4, 7, 0),
        (2, 0, 3, 0),
        (3, 2, 2, 3),
        (3, 3, 3, 3),
        (5, 1, 12, 4),
    ]
    assert_rows_equal(runs_df.drop("n_chars"), expected_runs)
    expected = dict(enumerate(texts)) | {
        1: "own line 1\nown line 2\n\n\nown line 3",
        2: "",
        3: f"{c}\nown line 4",
        5: "item -1\nitem 12",
    }
    assert_rows_equal(
        remove_line_runs(docs_df, runs_df),
        [(n, expected[n], *["clutter"] * 3) for n in [*expected, 0, 1, 9]],
    )


def test_removes_short_lines_duplicated_across_documents(spark):
    cases = [
        ("Read more\none\nRead more", "Read more\none"),
        ("two\nRead more", "two"),
        ("la\nRead more\nthree\nla\nRead more", "la\nthree\nla"),
        ("Home\nAbout\nfour", "Home\nAbout\nfour"),
        ("five\nHome\n\nAbout", "five"),
    ]
    texts, expected = zip(*cases)
    docs_df = make_documents_df(spark, texts, repeated=[2])
    assert_rows_equal(
        remove_line_runs(docs_df, repeated_runs(docs_df)),
        [*enumerate(expected), (2, expected[2])],
    )


def test_deduplicates_very_long_text(spark):
    lines = [f"row {n}" for n in range(60_000)]
    docs_df = make_documents_df(
        spark, ["\n".join(lines), "\n".join(["first", *lines, "last"])]
    )
    deduplicated_df = remove_line_runs(docs_df, repeated_runs(docs_df))
    assert_rows_equal(deduplicated_df, [(0, "\n".join(lines)), (1, "first\nlast")])


def test_corpus_line_deduplication_matches_reference(spark, corpus_dir):
    texts = {row.doc_id: row.text for row in read_table(corpus_dir, "documents")}
    expected_runs = reference_duplicate_runs(texts, MIN_CHARS)
    rows = queries.deduplicated_lines(spark, corpus_dir).collect()
    assert (
        sorted((row.doc_id, *run[:2]) for row in rows for run in row.removed_runs)
        == expected_runs
    )
    assert {row.doc_id: row.text for row in rows} == reference_remove_runs(
        texts, expected_runs
    )
    assert all(
        row.n_chars_removed == len(texts[row.doc_id]) - len(row.text) for row in rows
    )
