"""Time ranges, intervals and calendar windows.

All times are integer milliseconds: ``tod_ms`` counts from midnight and ``ts_ms`` from the epoch
(1970-01-01) in the same wall-clock time. Results are independent of the session time zone.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from datetime import datetime, timedelta
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import ceil, col, expr, floor, get, lit, split, unix_date

from logsluice.settings import DAY_MS, MINUTE_MS, SettingError, Settings

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MILLISECOND = "INTERVAL '0.001' SECOND"


def in_time_range(settings: Settings) -> Column:
    """Check whether ``tod_ms`` is strictly between the configured start and end."""
    return is_strictly_between(settings.start_ms, settings.end_ms)


def is_strictly_between(start_ms: Column | int, end_ms: Column | int) -> Column:
    """Like ``in_time_range``, but the bounds may vary per row."""
    tod_ms = col("tod_ms")
    return (tod_ms > start_ms) & (tod_ms < end_ms)


def aligned_bucket(start_ms: Column | int, width_ms: Column | int) -> Column:
    """Return the index of the fixed-width bucket containing ``tod_ms``; negative before the start."""
    return floor((col("tod_ms") - start_ms) / width_ms)


def legacy_bucket(start_ms: Column | int, width_ms: Column | int) -> Column:
    """Return the bucket index of ``tod_ms`` using the mode 2 report's legacy numbering.

    The number of intervals since the start is truncated toward zero, then decremented unless it is
    zero. As a result, bucket 0 spans three intervals and later lines are labelled one interval early.
    This is preserved for compatibility with archived reports.
    """
    n_intervals = ((col("tod_ms") - start_ms) / width_ms).cast("long")
    return n_intervals - (n_intervals != 0).cast("long")


def interval_labels(settings: Settings, *, short: bool = False) -> dict[int, str]:
    """Map every possible time-of-day bucket, in order, to a ``'from - to'`` label that wraps at midnight.

    With ``short``, each boundary omits zero milliseconds, and then zero seconds too.
    """
    start = settings.start_ms
    width = settings.interval_ms

    def format_boundary(bucket: int) -> str:
        boundary = datetime.min + timedelta(
            milliseconds=(start + bucket * width) % DAY_MS
        )
        text = boundary.time().isoformat("milliseconds")
        return re.sub("(:00)?[.]000$", "", text) if short else text

    buckets = range(-start // width - 1, (DAY_MS - 1 - start) // width + 1)
    return {
        bucket: f"{format_boundary(bucket)} - {format_boundary(bucket + 1)}"
        for bucket in buckets
    }


def interval_label(
    bucket: Column | str, settings: Settings, *, short: bool = False
) -> Column:
    """Return a bucket's label. A day has few buckets, so labels are looked up instead of formatted per row."""
    labels = interval_labels(settings, short=short)
    return lookup_label(labels.values(), _to_column(bucket) - min(labels))


def lookup_label(labels: Iterable[str], index: Column) -> Column:
    """Look up an interval label by index. The plan holds the labels as one string literal, which Spark splits once."""
    return get(split(lit(",".join(labels)), ","), index.cast("int"))


def day_start_ms() -> Column:
    """Return the start of ``log_date`` in epoch milliseconds."""
    return unix_date("log_date").cast("long") * DAY_MS


@cache
def dated_time() -> Column:
    """Combine ``log_date`` and ``tod_ms`` into epoch milliseconds."""
    return day_start_ms() + col("tod_ms")


def window_width_ms(minutes: int) -> int:
    """Convert a window width to milliseconds. It must divide a day evenly so that windows align with midnight."""
    if minutes < 1 or DAY_MS % (minutes * MINUTE_MS):
        raise SettingError(f"windows of {minutes} minutes do not divide a day evenly")
    return minutes * MINUTE_MS


def floor_to_window(ms: Column | str, width_ms: Column | int) -> Column:
    """Round ``ms`` down to the start of its tumbling window."""
    return floor(_to_column(ms) / width_ms) * width_ms


def as_timestamp(epoch_ms: Column | str) -> Column:
    """Convert epoch milliseconds to ``TIMESTAMP_NTZ``."""
    return expr(_EPOCH) + expr(_MILLISECOND) * _to_column(epoch_ms)


def as_millis(timestamp: Column | str, *, upward: bool = False) -> Column:
    """Convert ``TIMESTAMP_NTZ`` to integer epoch milliseconds, rounding down unless ``upward`` is set."""
    millis = (_to_column(timestamp) - expr(_EPOCH)).cast("decimal(20,6)") * 1_000
    return (ceil(millis) if upward else floor(millis)).cast("long")


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value
