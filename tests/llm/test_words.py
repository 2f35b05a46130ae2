"""Test token and term extraction against regex reference implementations."""

import random

import pyarrow as pa
import pytest

from logsluice.llm.words import document_frequencies, terms, tokens
from tests.llm.corpus import plain_terms, plain_tokens
from tests.support import assert_rows_equal


@pytest.mark.parametrize(
    ("cut", "plain"), [(tokens, plain_tokens), (terms, plain_terms)]
)
def test_tokenization_matches_regex_reference(cut, plain):
    rng = random.Random(0)
    texts = [
        None,
        *(
            "".join(rng.choices("aB7É日 \t\n\x0b\x1c\xa0._—😀", k=n % 20))
            for n in range(500)
        ),
    ]
    words = cut(pa.array(texts))
    decoded_words = words.vocabulary.take(words.codes).to_pylist()
    bounds = words.bounds()
    assert [decoded_words[start:end] for start, end in zip(bounds, bounds[1:])] == list(
        map(plain, texts)
    )


def test_invalid_utf8_bytes_separate_terms(spark):
    # Synthetic corruption: an invalid 0xFF byte between two letters.
    docs_df = spark.sql(
        "SELECT CAST(X'61FF62' AS STRING) AS text UNION ALL SELECT 'A a'"
    )
    assert_rows_equal(document_frequencies(docs_df), [("a", 2), ("b", 1)])
