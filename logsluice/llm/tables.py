"""Corpus table schemas, and helpers for materializing, joining and sampling intermediate tables."""

from __future__ import annotations

import functools
from collections.abc import Callable
from contextvars import copy_context
from typing import ParamSpec

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, octet_length, struct, to_json, xxhash64

from logsluice.operators.skew import HotKeyDetector
from logsluice.sources.tables import table_path
from logsluice.sources.workspace import materialize, scratch_scope

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    # Binary labels (0 or 1) for a subset of the documents.
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    # Test items that must be excluded from the training data.
    "benchmark": "item_id BIGINT, text STRING",
    "embeddings": "vec_id BIGINT, embedding ARRAY<FLOAT>",
    "pages": "page_id BIGINT, url STRING, html STRING",
}

BROADCAST_LIMIT_OPTION = "spark.logsluice.maxBroadcastBytes"
_BROADCAST_LIMIT = 16 << 20

_Arguments = ParamSpec("_Arguments")


def load_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def materialize_join_side(df: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join, and add a broadcast hint if it is within the size limit.

    Broadcasting avoids shuffling the other side, often the document texts. Above ``spark.logsluice.maxBroadcastBytes``
    this falls back to a shuffle join, so use a ``LookupTable`` if the other side may have hot keys.
    """
    materialized, can_broadcast = _materialize_and_check_size(df)
    return broadcast(materialized) if can_broadcast else materialized


class LookupTable:
    """A materialized lookup table for skew-tolerant joins on ``join_keys``.

    It is broadcast if it is within the size limit. Otherwise the other side's keys are counted and hot keys are salted.
    """

    def __init__(self, lookup_df: DataFrame, *join_keys: str) -> None:
        self.facts, self._is_small = _materialize_and_check_size(lookup_df)
        self._keys = list(join_keys)

    def onto(
        self, df: DataFrame, how: str = "inner", spread_by: str = "doc_id"
    ) -> DataFrame:
        """Join ``df`` to the lookup table. The ``spread_by`` column is used for salting and should vary within a key."""
        if self._is_small:
            return df.join(broadcast(self.facts), self._keys, how)
        return HotKeyDetector(df, *self._keys).join(df, self.facts, spread_by, how)


def bounded_sample(df: DataFrame, max_rows: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_rows`` distinct rows, selected and ordered by row hash.

    A prefilter on the hash sends only about twice that many rows to the single task that applies the limit.
    """
    df, row_hash = df.distinct(), xxhash64(*df.columns)
    fraction = min((2 * max_rows + 100) / max(df.count(), 1), 1.0)
    return (
        df.filter(row_hash / 2.0**64 + 0.5 <= fraction)
        .orderBy(row_hash, *df.columns)
        .limit(max_rows)
    )


def leaves_only_its_result(
    operator: Callable[_Arguments, DataFrame],
) -> Callable[_Arguments, DataFrame]:
    """Decorate an operator to materialize its result and then clean up its intermediate tables."""

    @functools.wraps(operator)
    def wrapper(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> DataFrame:
        outer_context = copy_context()
        with scratch_scope():
            return outer_context.run(materialize, operator(*args, **kwargs))

    return wrapper


def _materialize_and_check_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize ``df`` and check whether it can be broadcast. Uses its JSON size, since compressed size is misleading."""
    observation = Observation()
    materialized = materialize(
        df.observe(
            observation, F.sum(octet_length(to_json(struct(*df.columns)))).alias("size")
        )
    )
    max_bytes = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_OPTION, str(_BROADCAST_LIMIT))
    )
    return materialized, (observation.get["size"] or 0) <= max_bytes
