"""Java regular expression matching on payloads.

A line whose payload contains a match is a *hit*; the matched text is an *instance*.
"""

from __future__ import annotations

import re

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract, regexp_extract_all, rlike

_PLAIN_SEQUENCE = r"(?:\[[\w-]+\]|\w)+"
_REPEATED_GROUP = re.compile(
    rf"\((?P<unit>{_PLAIN_SEQUENCE}(?:\|{_PLAIN_SEQUENCE})*)\)\{{(?P<least>[1-9]),(?P<most>[0-9]*)\}}",
    re.ASCII,
)


def unroll_pattern(pattern: str) -> str:
    """Unroll the required repetitions of ``(unit){m,n}``; return any other pattern unchanged.

    The matches are identical, but Java finds them about twice as fast because it avoids setting up
    the quantifier loop at every position. Regex matching is the largest cost in most reports.
    """
    match = _REPEATED_GROUP.fullmatch(pattern)
    if match is None:
        return pattern
    unit = f"(?:{match['unit']})"
    min_repeats = int(match["least"])
    optional_repeats = int(match["most"]) - min_repeats if match["most"] else ""
    return f"{unit * min_repeats}{unit}{{0,{optional_repeats}}}"


def is_hit(pattern: str, text: Column | str = "payload") -> Column:
    """Check whether the text contains a match."""
    return rlike(text, lit(unroll_pattern(pattern)))


def is_error_hit(pattern: str) -> Column:
    """Check whether the line is an ERROR-level hit. The cheaper level predicate comes first."""
    return (col("level") == "ERROR") & is_hit(pattern)


def extract_matches(pattern: str) -> Column:
    """Extract all non-overlapping matches from the payload, left to right."""
    return regexp_extract_all("payload", lit(unroll_pattern(pattern)), 0)


def extract_first_match(pattern: str) -> Column:
    """Extract the first match from the payload. Assumes the line is a hit."""
    return regexp_extract("payload", unroll_pattern(pattern), 0)


def get_pattern_error(spark: SparkSession, pattern: str | None) -> str | None:
    """Return an error message if the pattern is missing or not a valid Java regex, otherwise None."""
    if pattern is None:
        return "no regular expression is given"
    try:
        spark._jvm.java.util.regex.Pattern.compile(pattern)
    except IllegalArgumentException as error:
        return (
            f"{pattern!r} is no valid regular expression: {str(error).splitlines()[0]}"
        )
    return None
