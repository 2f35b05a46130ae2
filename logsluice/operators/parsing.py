"""Parse raw log lines into typed, annotated rows. All transformations are narrow (no shuffle)."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    isnotnull,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from logsluice.functions import clock, patterns, tokens
from logsluice.settings import LEVELS, SettingError, Settings

_ERROR_CONTEXT_COLUMNS = ("file_path", "file_id", "byte_offset", "line")


def parse_logs(lines: DataFrame) -> DataFrame:
    """Add ``tod_ms``, ``level`` and ``payload`` to every line; missing fields are null."""
    return lines.withColumns(
        {
            "tod_ms": tokens.time_of_day(),
            "level": tokens.level(),
            "payload": tokens.payload(),
        }
    )


def parse_entries(lines: DataFrame, levels: Sequence[str] | None = None) -> DataFrame:
    """Keep the lines with a valid time and a level, and add ``tod_ms``, ``level`` and ``payload``.

    If ``levels`` is given, other lines are filtered out first and skip timestamp validation.
    """
    if levels is not None:
        lines = lines.filter(tokens.entry_level().isin(*levels))
    return with_entry_fields(lines.filter(tokens.is_entry()))


def with_entry_fields(lines: DataFrame) -> DataFrame:
    """Add ``tod_ms``, ``level`` and ``payload`` to lines that have already been validated."""
    return lines.withColumns(tokens.entry_fields())


def validate_logs(
    lines: DataFrame, on_error: Literal["flag", "drop", "fail"] = "flag"
) -> DataFrame:
    """Add ``reject_reason``: ``blank``, ``too_few_tokens``, ``bad_time``, or null for a valid line.

    ``drop`` keeps only valid lines. ``fail`` fails the job with an error identifying the rejected line.
    """
    if on_error == "drop":
        lines = lines.filter(tokens.is_entry())
    elif on_error == "fail":
        lines = assert_valid_lines(lines, tokens.is_entry())
    elif on_error != "flag":
        raise SettingError(
            f"on_error must be 'flag', 'drop' or 'fail', not {on_error!r}"
        )
    return lines.withColumn("reject_reason", tokens.reject_reason())


def assert_valid_lines(lines: DataFrame, is_valid: Column) -> DataFrame:
    """Return lines unchanged, but fail the job on the first that violates ``is_valid``, with its location and reason."""
    error_context = to_json(
        struct(*(name for name in _ERROR_CONTEXT_COLUMNS if name in lines.columns))
    )
    error_message = concat(
        lit("malformed log line ("), tokens.reject_reason(), lit("): "), error_context
    )
    # Use a filter so the optimizer cannot prune the check as it would an unused column.
    return lines.filter(when(is_valid, True).otherwise(raise_error(error_message)))


def level_tokens(lines: DataFrame) -> DataFrame:
    """Return one row per level token at any position in any line, with the token as ``level``."""
    return lines.withColumn("level", explode(tokens.all_tokens())).filter(
        col("level").isin(*LEVELS)
    )


def flag_matches(logs: DataFrame, settings: Settings) -> DataFrame:
    """Add the columns that the reports aggregate: ``hit``, ``in_range`` and ``payload_len``."""
    return logs.withColumns(
        {
            "hit": patterns.is_hit(settings.pattern),
            "in_range": clock.in_time_range(settings),
            "payload_len": tokens.utf16_length("payload"),
        }
    )


def assign_intervals(logs: DataFrame, settings: Settings) -> DataFrame:
    """Assign each line to an interval, measured from the start time.

    ``bucket`` and ``interval_label`` identify its fixed-width interval; ``legacy_bucket`` and
    ``legacy_label`` identify the interval used by the mode 2 report.
    """
    return logs.withColumns(
        {
            "bucket": clock.aligned_bucket(settings.start_ms, settings.interval_ms),
            "legacy_bucket": clock.legacy_bucket(
                settings.start_ms, settings.interval_ms
            ),
        }
    ).withColumns(
        {
            "interval_label": clock.interval_label("bucket", settings),
            "legacy_label": clock.interval_label("legacy_bucket", settings, short=True),
        }
    )


def with_event_time(entries: DataFrame) -> DataFrame:
    """Keep the entries whose file has a date, and add ``ts_ms``, the date plus the time of day."""
    return entries.filter(isnotnull("log_date")).withColumn("ts_ms", clock.dated_time())


def with_event_time_for_known_hosts(entries: DataFrame) -> DataFrame:
    """Like ``with_event_time``, but also drop entries with a null host."""
    return with_event_time(entries.filter(isnotnull("host")))
