"""Expressions that parse fields from the ``line`` column.

The line format is ``HH:mm:ss.SSS [thread] LEVEL - message``. Every space (U+0020) is a delimiter, and only
trailing empty tokens are dropped. The first token is the time, the third the level and the last the
payload. Individual tokens are extracted by scanning bytes, which is about twice as fast as splitting.

Nearly every job uses these fixed expressions, so they are cached per process.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    encode,
    instr,
    isnull,
    octet_length,
    rtrim,
    shiftright,
    split,
    substr,
    substring,
    substring_index,
    when,
)

from logsluice.settings import HOUR_MS, MINUTE_MS, SECOND_MS, TIME_REGEX

BLANK = "blank"
TOO_FEW_TOKENS = "too_few_tokens"
BAD_TIME = "bad_time"

MESSAGE_SEPARATOR = " - "


@cache
def all_tokens() -> Column:
    """Split the line into tokens."""
    return split("line", " ")


@cache
def has_time() -> Column:
    """Check whether the first token is a valid time of day."""
    return substring_index("line", " ", 1).rlike(rf"^{TIME_REGEX}\z")


@cache
def has_level() -> Column:
    """Check whether the line has a third token."""
    trimmed = rtrim("line")
    return substring_index(trimmed, " ", 2) != trimmed


@cache
def is_entry() -> Column:
    """Check whether the line starts a log entry, as opposed to a stack trace line or a malformed line."""
    return has_time() & has_level()


@cache
def entry_time() -> Column:
    """Parse the time as milliseconds since midnight. Assumes the line has a valid time."""

    def parse_int(position: int, length: int) -> Column:
        return substring("line", position, length).try_cast("long")

    return (
        parse_int(1, 2) * HOUR_MS
        + parse_int(4, 2) * MINUTE_MS
        + parse_int(7, 2) * SECOND_MS
        + parse_int(10, 3)
    )


@cache
def entry_level() -> Column:
    """Extract the level. Assumes the line has a third token."""
    return substring_index(substring_index("line", " ", 3), " ", -1)


@cache
def time_of_day() -> Column:
    """Return milliseconds since midnight, or null if the first token is not a valid time."""
    return when(has_time(), entry_time())


@cache
def level() -> Column:
    """Return the third token without normalization, or null if it is missing."""
    return when(has_level(), entry_level())


@cache
def payload() -> Column:
    """Return the last token, or an empty string for a blank line."""
    return substring_index(rtrim("line"), " ", -1)


def entry_fields() -> dict[str, Column]:
    """Return the time, level and payload expressions by column name. Assumes the line is a valid entry."""
    return {"tod_ms": entry_time(), "level": entry_level(), "payload": payload()}


@cache
def message() -> Column:
    """Return the text after the first `` - ``, or null if the separator is missing.

    The separator's trailing space is included so that every word is preceded by a space.
    """
    separator_pos = instr("line", MESSAGE_SEPARATOR)
    return when(
        separator_pos > 0, substr("line", separator_pos + (len(MESSAGE_SEPARATOR) - 1))
    )


@cache
def reject_reason() -> Column:
    """Return the reason the line fails validation, or null for a valid entry."""
    return (
        when(isnull("line") | (rtrim("line") == ""), BLANK)
        .when(~has_level(), TOO_FEW_TOKENS)
        .when(~has_time(), BAD_TIME)
    )


def utf16_length(text: Column | str) -> Column:
    """Count UTF-16 code units, as Java does: characters above U+FFFF count as two. ASCII text is not re-encoded."""
    n_bytes = octet_length(text)
    n_code_units = shiftright(octet_length(encode(text, "UTF-16BE")), 1)
    return when(F.length(text) == n_bytes, n_bytes).otherwise(n_code_units).cast("long")
