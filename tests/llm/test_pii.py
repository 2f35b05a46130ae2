"""Test PII detection against Python regexes, and disclosing-term detection on a synthetic corpus.

All names, addresses and numbers are fictitious.
"""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import pytest

from logsluice.llm import pii, queries
from tests.llm.corpus import (
    make_documents_df,
    plain_terms,
    random_text,
    table,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import assert_rows_equal, read_table


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + i % 2), 10))
            for i, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda *_: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, _: all(int(octet) <= 255 for octet in text.split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda _, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda _, digits: 10 <= len(digits) <= 15),
}


def reference_pii_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_PII_RULES.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return [span for *_, span in sorted(matches)]


@pytest.fixture
def jumbled_dir(tmp_path):
    rng = random.Random(0)
    fragments = [
        *"@.. -+(_😀é\n",
        "a",
        "b.c",
        "x@y.z",
        "7",
        "25",
        "256",
        "1.2.3.4",
        "0000000000001",
        "+1 555 010",
        "4111 1111 1111 1111",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(0, 40))) for _ in range(1_500)
    ]
    return write_corpus(
        tmp_path,
        documents=enumerate([None, "a@b.c_d@e.f", "4111111111111111@x.org", *texts]),
    )


@pytest.mark.parametrize("data", ["corpus_dir", "jumbled_dir"])
def test_detected_entities_match_reference_regexes(spark, request, data):
    data_dir = request.getfixturevalue(data)
    texts = {row.doc_id: row.text for row in read_table(data_dir, "documents")}
    for row in queries.personal_data(spark, data_dir).collect():
        text = texts.pop(row.doc_id)
        spans = reference_pii_spans(text)
        assert [
            span
            for span in row.spans.split(",")
            if span and not span.startswith(pii.TERM)
        ] == spans
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert list(row[1:5]) == [
            sum(span.startswith(kind) for span in spans) for kind in REFERENCE_PII_RULES
        ]
        assert (row.sanitised_text == text) == (not spans)
    assert not texts


def test_disclosing_terms_are_generalised_or_removed(spark, no_broadcasts):
    mentions = ["write to Zanzibar Qwertle at z.q@example.org today"] * 4
    mentions[0] += f" {'to people ' * 20} Faraway says QWERTLE"
    texts = [
        *mentions,
        "Xylophonist at once@example.org",
        *["write to zany people at home today"] * 94,
        "Zanzibar",
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, texts, repeated=range(100)),
        "kind",
        "end",
        "edits",
        "term",
    )

    terms_df = pii.find_disclosing_terms(
        docs_df, pii.find_mentions(docs_df), pii.RedactionPolicy(min_documents=3)
    )
    expected = [
        ("qwertle", 1.0, False),
        ("zanzibar", math.log((4 / 5) / (4 / 100)) / -math.log(4 / 100), True),
    ]
    assert_rows_equal(terms_df, [("email:z.q@example.org", *row) for row in expected])

    def redact_text(text):
        if "@" in text:
            text = re.sub(
                "(?i)qwertle|xylophonist|faraway|says",
                "[REMOVED]",
                text.replace("Zanzibar", "Za*"),
            )
        return re.sub(r"\S+@\S+", "[EMAIL]", text)

    expected = [
        (doc_id, redact_text(text), *["clutter"] * 4)
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(pii.redact(docs_df, pii.sensitive_spans(docs_df)), expected * 2)


def test_redacts_disclosing_terms_regardless_of_position(spark):
    body = "and so on " * 50
    cases = [
        *[(f"Qwertle {body}z@example.org", f"[REMOVED] {body}[EMAIL]")] * 3,
        ("Vexley v@example.org", "[REMOVED] [EMAIL]"),
        *[(f"Vexley {body}v@example.org", f"[REMOVED] {body}[EMAIL]")] * 3,
        ("Jubjub, 42, card 4111 1111 1111 1111", "[REMOVED], 42, card [CARD]"),
        ("Kyrmit kyrmit@example.org", "[REMOVED] [EMAIL]"),
        *[("kyrmit@example.org", "[EMAIL]")] * 3,
        ("ΞΕΝΟΣ.and 10.0.0.1", "[REMOVED].and [IP]"),
        *[(f"{body}42 card",) * 2] * 90,
    ]
    texts, expected = zip(*cases)
    docs_df = make_documents_df(spark, texts)
    assert_rows_equal(
        pii.redact(docs_df, pii.sensitive_spans(docs_df)), enumerate(expected)
    )


def test_corpus_disclosing_terms_match_reference(spark, corpus_dir):
    texts = {row.doc_id: row.text for row in read_table(corpus_dir, "documents")}
    terms_by_doc = {doc_id: set(plain_terms(text)) for doc_id, text in texts.items()}
    doc_freq = Counter(
        term for doc_terms in terms_by_doc.values() for term in doc_terms
    )
    doc_ids_by_entity = defaultdict(set)
    masked_texts = dict(texts)
    expected = set()
    for doc_id, text in texts.items():
        for kind, *span in (span.split(":") for span in reference_pii_spans(text)):
            start, end = map(int, span)
            doc_ids_by_entity[kind, re.sub("[ ()-]", "", text[start:end].lower())].add(
                doc_id
            )
            masked_texts[doc_id] = (
                masked_texts[doc_id][:start]
                + " " * (end - start)
                + masked_texts[doc_id][end:]
            )
    for doc_ids in doc_ids_by_entity.values():
        for term in {
            term for doc_id in doc_ids for term in plain_terms(masked_texts[doc_id])
        }:
            cooccurrence_ids = [
                doc_id for doc_id in doc_ids if term in terms_by_doc[doc_id]
            ]
            if (
                cooccurrence_ids
                and 1
                - math.log(len(cooccurrence_ids) / doc_freq[term])
                / math.log(len(doc_ids) / len(texts))
                > 0.9
            ):
                expected |= {(doc_id, term) for doc_id in cooccurrence_ids}
    actual = {
        (row.doc_id, texts[row.doc_id][int(start) : int(end)].lower())
        for row in queries.personal_data(spark, corpus_dir).collect()
        for start, end in re.findall(r"term:(\d+):(\d+)", row.spans)
    }
    assert expected and actual == expected


def test_redacts_long_email_list(spark):
    email_list = "".join(f"name{n} user{n}@example.org\n" for n in range(10_000))
    docs_df = make_documents_df(spark, [email_list, email_list, "other"])
    expected = ["[REMOVED] [EMAIL]\n" * 10_000] * 2 + ["other"]
    assert_rows_equal(
        pii.redact(docs_df, pii.sensitive_spans(docs_df)), enumerate(expected)
    )


def test_handles_overlapping_spans_and_very_long_texts(spark):
    texts = [
        "😀 +1 555 010 0199@x.org!",
        "9" * 300_000,
        "a" * 300_000,
        "a@b" + ".c" * 100_000,
        "é 10.0.0.1, " * 20_000,
        None,
    ]
    docs_df = make_documents_df(spark, texts)
    expected = [
        "😀 [PHONE]!",
        *texts[1:3],
        "[EMAIL]",
        "[REMOVED] [IP], " * 20_000,
        None,
    ]
    assert_rows_equal(
        pii.redact(docs_df, pii.sensitive_spans(docs_df)), enumerate(expected)
    )


def test_non_disclosing_terms_are_not_shuffled_individually(
    spark, many_tasks, shuffled
):
    body = random_text("letter", 500)
    docs_df = make_documents_df(
        spark,
        [*(f"{body} name{n} user{n}@example.org" for n in range(100)), *[body] * 100],
    )
    spans_df = pii.sensitive_spans(docs_df)
    assert dict(spans_df.groupBy("kind").count().collect()) == {
        "email": 100,
        pii.TERM: 100,
    }
    assert 0 < shuffled["rows"] < 100 * 500 / 4


@pytest.mark.parametrize("n_common_terms", [1, 1_000])
def test_handles_edge_case_rows_and_varying_entity_frequencies(
    spark, monkeypatch, n_common_terms
):
    monkeypatch.setattr(pii, "_MAX_COMMON_TERMS", n_common_terms)
    rows = [
        (None, "Nobody n@x.org"),
        (1, None),
        (2, ""),
        *[(3, "Twice t@x.org")] * 2,
        (4, "Left l@x.org"),
        (4, "Rite"),
        (5, "Desk d@x.org 10.0.0.1"),
        *((n, "Desk d@x.org") for n in range(6, 12)),
        *((n, "d l n t x org 10 0 1") for n in range(12, 60)),
    ]
    spans_df = pii.sensitive_spans(table(spark, rows, "doc_id BIGINT, text STRING"))
    email_starts = [(None, 7), (3, 6), *((n, 5) for n in range(4, 12))]
    name_ends = [(3, 5), (4, 8), (4, 8), *((n, 4) for n in range(5, 12))]
    expected = [
        (5, "ip", 13, 21, "[IP]"),
        *((n, "email", start, start + 7, "[EMAIL]") for n, start in email_starts),
        # Distinct texts sharing a doc_id are measured together, so both name spans of doc 4 end at their combined length.
        *((n, pii.TERM, 4 if n == 4 else 0, end, "[REMOVED]") for n, end in name_ends),
    ]
    assert_rows_equal(spans_df, expected)


def test_entity_in_every_document_does_not_suppress_other_disclosures(spark):
    docs_df = make_documents_df(
        spark, ["Qwertle 10.0.0.1 a@x.org", *["10 0 1 a@x.org"] * 9]
    )
    assert_rows_equal(
        pii.find_disclosing_terms(docs_df, pii.find_mentions(docs_df)),
        [("ip:10.0.0.1", "qwertle", 1.0, False)],
    )
    assert_rows_equal(pii.sensitive_spans(make_documents_df(spark, [])), [])
