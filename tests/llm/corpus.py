"""Helpers for building small test corpora."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from logsluice.llm.tables import SCHEMAS
from logsluice.sources.tables import empty_table, table_path

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]


def to_arrow_table(rows, schema):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def table(spark, rows, schema):
    rows = list(rows)
    return (
        spark.createDataFrame(to_arrow_table(rows, schema), schema).coalesce(2)
        if rows
        else empty_table(spark, schema)
    )


def make_documents_df(spark, texts, repeated=()):
    """Build a documents DataFrame with IDs 0, 1, 2, ..., plus a duplicate row for each ID in ``repeated``."""
    return table(
        spark,
        [*enumerate(texts), *((i, texts[i]) for i in repeated)],
        "doc_id BIGINT, text STRING",
    )


def with_conflicting_columns(df, *column_names):
    """Add dummy columns whose names collide with an operator's internal column names."""
    return df.withColumns(dict.fromkeys(column_names, lit("clutter")))


def write_corpus(folder, **tables):
    """Write all corpus tables to ``folder`` as Parquet; omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), table_path(folder, name)
        )
    return str(folder)


def random_words(seed, count):
    """Generate ``count`` synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def random_text(seed, count):
    return " ".join(random_words(seed, count))


def plain_tokens(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def plain_terms(text):
    return re.findall(r"[^\W_]+", (text or "").lower())
