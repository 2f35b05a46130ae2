"""Message template extraction using a fixed masking rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import contains, count_if, lit, regexp_replace, rtrim, trim

from logsluice.functions import patterns, tokens
from logsluice.functions.rows import row_count
from logsluice.settings import DEFAULT_PATTERN

WILDCARD = "<*>"

# Matches consecutive tokens that each contain something other than ASCII letters, including leading spaces.
# The quantifiers are possessive so that Java can match lines of any length without recursion.
_VARIABLE_RUN = "(?: ++[A-Za-z]*+[^ ]++)++"


def message_templates(entries: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Count lines and hits per level and ``template``, masking each run of non-alphabetic tokens as ``<*>``."""
    masked = regexp_replace(tokens.message(), _VARIABLE_RUN, f" {WILDCARD}")
    # Normalize spaces after the first aggregation, when duplicate masked messages have been collapsed.
    return (
        entries.filter(contains(rtrim("line"), lit(tokens.MESSAGE_SEPARATOR)))
        .groupBy("level", masked.alias("masked"))
        .agg(
            row_count().alias("n_lines"),
            count_if(patterns.is_hit(pattern)).alias("n_hits"),
        )
        .groupBy("level", trim(regexp_replace("masked", " +", " ")).alias("template"))
        .agg(F.sum("n_lines").alias("n_lines"), F.sum("n_hits").alias("n_hits"))
    )
