"""Scan the logs for the patterns in a watchlist table."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame

from logsluice.functions.patterns import get_pattern_error
from logsluice.operators.matches import multi_pattern_scan
from logsluice.settings import Settings
from logsluice.sources.tables import empty_table, iter_row_batches

logger = logging.getLogger(__name__)

_SCHEMA = (
    "pattern_id BIGINT, level STRING, n_hits BIGINT, n_in_range BIGINT, max_len BIGINT"
)


@dataclass(frozen=True)
class WatchlistScan:
    """Hits per pattern and level, and an error message for each invalid ``pattern_id``."""

    hits: DataFrame
    unusable: dict[int, str]


def scan_watchlist(
    entries_df: DataFrame,
    watchlist_df: DataFrame,
    settings: Settings,
    per_scan: int = 32,
) -> WatchlistScan:
    """Count the hits for every ``regex`` in ``watchlist_df``, evaluating ``per_scan`` patterns in each log scan.

    A null or invalid pattern is reported and skipped; it does not fail the others.
    """
    spark = entries_df.sparkSession
    hits_df = empty_table(spark, _SCHEMA)
    pattern_errors = {}
    for batch in iter_row_batches(watchlist_df.select("pattern_id", "regex"), per_scan):
        regexes = {}
        for pattern_id, regex in batch:
            if error := get_pattern_error(spark, regex):
                logger.warning("pattern %d is skipped: %s", pattern_id, error)
                pattern_errors[pattern_id] = error
            else:
                regexes[pattern_id] = regex
        if regexes:
            hits_df = hits_df.unionByName(
                multi_pattern_scan(entries_df, regexes, settings)
            )
    return WatchlistScan(hits_df, pattern_errors)
