"""Test license detection and license inheritance from parent directories."""

import math
from collections import Counter

import pytest

from logsluice.llm.license_templates import (
    FULL_TEXTS,
    PROPRIETARY,
    STANDARD_TEXTS,
    Template,
)
from logsluice.llm.licenses import UNKNOWN, scan_licenses
from logsluice.llm.tables import load_corpus_table
from tests.llm.corpus import plain_terms, random_text, table, with_conflicting_columns
from tests.support import assert_rows_equal, read_table

FILES_SCHEMA = "doc_id BIGINT, path STRING, text STRING"


def test_resolves_license_from_notice_or_nearest_license_file(spark, no_broadcasts):
    def format_header(text):
        return "\n".join(
            f" * {line}"
            for line in [
                "Copyright 2025 A. Person. All rights reserved.",
                "",
                *text.split("\n"),
            ]
        )

    cases = [
        (
            "LICENSE",
            f"MIT License\n\nCopyright (c) 2025 A. Person\n\n{STANDARD_TEXTS['MIT']}",
            "MIT",
            "LICENSE",
        ),
        ("main.py", random_text(0, 50), "MIT", "LICENSE"),
        ("a/COPYING.txt", STANDARD_TEXTS["GPL-2.0"], "GPL-2.0", "a/COPYING.txt"),
        ("a/licence", STANDARD_TEXTS["ISC"], "ISC", "a/licence"),
        ("a//b/c/deep.c", None, "GPL-2.0", "a/COPYING.txt"),
        ("a/b/license.py", "", "GPL-2.0", "a/COPYING.txt"),
        ("ab/similar name.c", "licensed under a bridge", "MIT", "LICENSE"),
        (
            "a/odd/LICENSE.md",
            "Do as you please, within reason.",
            UNKNOWN,
            "a/odd/LICENSE.md",
        ),
        ("a/odd/x.c", random_text(1, 50), UNKNOWN, "a/odd/LICENSE.md"),
        (
            "a/tag.c",
            f"// SPDX-License-Identifier: LGPL-2.1\n{random_text(2, 50)}",
            "LGPL-2.1",
            "a/tag.c",
        ),
        (
            "a/long.txt",
            f"{random_text(3, 400_000)}. Licensed under CC BY-SA 4.0. {random_text(4, 9)}",
            "CC-BY-SA-4.0",
            "a/long.txt",
        ),
        (None, "All rights reserved.", PROPRIETARY, None),
        (None, random_text(5, 50), None, None),
        *(
            (
                f"h/{name}",
                f"/*\n{format_header(text)}\n */\n{random_text(6, 300)}",
                name,
                f"h/{name}",
            )
            for name, text in STANDARD_TEXTS.items()
        ),
    ]
    indexed_cases = [*enumerate(cases), (1, cases[1]), (2, cases[2])]
    files_df = with_conflicting_columns(
        table(spark, [(n, *case[:2]) for n, case in indexed_cases], FILES_SCHEMA),
        "license",
        "folder",
        "cosine",
    )
    result_df = scan_licenses(files_df).select("doc_id", "license", "license_path")
    assert_rows_equal(result_df, [(n, *case[2:]) for n, case in indexed_cases])


def test_detects_long_licenses_from_full_text(spark):
    texts = {
        name: f"Copyright (c) 2025 A. Person\n\n{text}"
        for name, text in FULL_TEXTS.items()
    }
    # Synthetic license: the GPL terms under a different name.
    texts[UNKNOWN] = (
        FULL_TEXTS["GPL-3.0"]
        .partition("END OF TERMS")[0]
        .replace("GNU GENERAL", "EXAMPLE")
    )
    cases = [(f"{name}/COPYING", text, name) for name, text in texts.items()]
    cases += [(f"{name}/src/main.c", random_text(name, 50), name) for name in texts]
    result_df = scan_licenses(
        table(spark, [(n, *case[:2]) for n, case in enumerate(cases)], FILES_SCHEMA)
    )
    assert_rows_equal(
        result_df.select("path", "license"), [(path, name) for path, _, name in cases]
    )


def test_cosine_similarity_matches_tf_idf_reference(spark):
    template = Template("Fair", "use it freely and share it freely")
    texts = ["Use it freely, and kindly share it", "use and share", "and so on"]

    def compute_tf_idf(text):
        doc_freq = Counter(
            term for doc_text in texts for term in set(plain_terms(doc_text))
        )
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(4 / (1 + doc_freq[term])))
            for term, n in Counter(plain_terms(text)).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    cosine = sum(
        weight * compute_tf_idf(template.text)[term]
        for term, weight in compute_tf_idf(texts[0]).items()
    )
    rows = scan_licenses(
        table(
            spark, [(n, f"{n}.txt", text) for n, text in enumerate(texts)], FILES_SCHEMA
        ),
        [template],
    ).collect()
    assert {row.doc_id: row.cosine for row in rows} == {
        0: pytest.approx(cosine),
        1: None,
        2: None,
    }


def test_detects_license_notices_in_corpus(spark, corpus_dir):
    license_by_keyword = {
        "MIT L": "MIT",
        "Apache": "Apache-2.0",
        "GNU": "GPL-3.0",
        "BY-NC": "CC-BY-NC-4.0",
        "rights": PROPRIETARY,
    }
    files_df = load_corpus_table(spark, corpus_dir, "documents").withColumnRenamed(
        "source", "path"
    )
    expected = [
        (
            row.doc_id,
            sorted(
                name
                for keyword, name in license_by_keyword.items()
                if keyword in row.text
            ),
        )
        for row in read_table(corpus_dir, "documents")
    ]
    assert_rows_equal(
        scan_licenses(files_df).select("doc_id", "own_licenses"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows_equal(scan_licenses(table(spark, [], FILES_SCHEMA)), [])
