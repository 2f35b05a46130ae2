"""Test secret candidate extraction and the random forest on held-out files. All credentials are randomly generated."""

import random
import string

from pyspark.sql.functions import col, lit

from logsluice.llm.secret_scan import find_candidates, scan_secrets
from tests.llm.corpus import random_text, table, with_conflicting_columns, random_words
from tests.support import assert_rows_equal

FILES_SCHEMA = "doc_id BIGINT, path STRING, text STRING"


def make_synthetic_files(doc_ids):
    """Yield files with one candidate each; odd IDs contain secrets. Each feature type is needed to classify some files."""
    for doc_id in doc_ids:
        rng = random.Random(doc_id)
        digest = "".join(rng.choices("0123456789abcdef", k=40))
        token = "".join(
            rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 30))
        )
        phrase = "".join(
            word for word in random_words(doc_id % 9, 30) if len(word) > 3
        )[:30]
        variants = [
            ("src/app.py", f"commit {digest}"),
            ("src/app.py", f'token = "{digest}"'),
            ("src/app.py", f"password={phrase}"),
            (
                "src/app.py",
                f"password={''.join(rng.choices(string.ascii_lowercase, k=30))}",
            ),
            ("tests/fixtures/sample.py", f"api_key: {token}"),
            ("deploy/settings.yml", f"api_key: {token}"),
        ]
        path, line = variants[doc_id % len(variants)]
        yield doc_id, path, f"{random_text(doc_id, 30)}\n{line}\n{random_text(-doc_id, 5)}"


def test_finds_candidates_with_offsets(spark):
    texts = [
        "😀 DB_Password: 'p@ss/word!' key=short",
        "see postgres://app:s3cr3t@db.example/x",
        f"secret={'Ab1' * 9}!",
        None,
    ]
    candidates_df = find_candidates(
        table(spark, [(n, None, text) for n, text in enumerate(texts)], FILES_SCHEMA)
    )
    expected = [
        (0, 16, 26, "p@ss/word!"),
        (1, 19, 25, "s3cr3t"),
        (2, 7, 35, "Ab1" * 9 + "!"),
    ]
    assert_rows_equal(candidates_df.select("doc_id", "start", "end", "value"), expected)


def test_rejects_false_positives_in_held_out_files(spark):
    findings_df = find_candidates(
        table(spark, make_synthetic_files(range(600)), FILES_SCHEMA)
    )
    incomplete_df = table(
        spark, [(None, 1), ("x", None)], "value STRING, is_secret INT"
    )
    findings_df = findings_df.withColumn("is_secret", col("doc_id") % 2).unionByName(
        incomplete_df, allowMissingColumns=True
    )
    held_out = list(make_synthetic_files(range(1_000, 1_300)))
    edge_cases = [
        (2_000, None, None),
        (2_002, "a", ""),
        (2_001, None, f"{random_text(0, 400_000)} {held_out[3][2]}"),
        held_out[3],
    ]
    files_df = with_conflicting_columns(
        table(spark, held_out + edge_cases, FILES_SCHEMA), "features", "score"
    )
    rows = scan_secrets(files_df, findings_df, max_findings=500).collect()
    assert (
        len(rows) == 302 and sum(row.is_secret == row.doc_id % 2 for row in rows) >= 297
    )
    assert all(len(row.preview) <= 5 for row in rows)
    assert [row.is_secret for row in rows if row.doc_id in (1_003, 2_001)] == [True] * 3


def test_dictionary_keeps_rare_words_in_large_vocabulary(spark):
    rng = random.Random(0)
    words = ["".join(rng.choices(string.ascii_lowercase, k=12)) for _ in range(60_240)]
    rare = words[:20]
    unknown = words[20:240]
    common = words[240:]
    # The passwords are synthetic. Only the dictionary feature separates false positives from secrets.
    labelled_rows = [
        ("a", "password=", word, "", word in unknown)
        for word in common[:200] + unknown[20:]
    ]
    findings_df = table(
        spark,
        labelled_rows,
        "path STRING, before STRING, value STRING, after STRING, is_secret BOOLEAN",
    )
    texts = (
        [f"password={word}" for word in rare + unknown[:20]]
        + [" ".join(rare)]
        + [" ".join(common)] * 3
    )
    result_df = scan_secrets(
        table(spark, [(n, "a", text) for n, text in enumerate(texts)], FILES_SCHEMA),
        findings_df,
    )
    assert_rows_equal(
        result_df.select("doc_id", "is_secret"), [(n, n >= 20) for n in range(40)]
    )


def test_handles_no_files_or_no_findings(spark):
    files_df = table(spark, make_synthetic_files([1]), FILES_SCHEMA)
    empty_df = table(spark, [], FILES_SCHEMA)
    empty_findings_df = find_candidates(empty_df).withColumn("is_secret", lit(True))
    assert_rows_equal(scan_secrets(empty_df, empty_findings_df), [])
    assert_rows_equal(
        scan_secrets(files_df, empty_findings_df).select("score", "is_secret"),
        [(1.0, True)],
    )
