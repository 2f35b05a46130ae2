"""Report settings: the search pattern, time range and interval width."""

from __future__ import annotations

import logging
import re
from collections.abc import Mapping
from dataclasses import dataclass, fields
from decimal import Decimal

logger = logging.getLogger(__name__)

SECOND_MS = 1_000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# The marker that applications inject into messages: five to fifteen three-character groups.
DEFAULT_PATTERN = "([a-c][e-g][0-3]|[A-Z][5-9][f-w]){5,15}"

# Log levels, from least to most severe.
LEVELS = ("DEBUG", "INFO", "WARN", "ERROR")

# A time of day: HH:mm:ss.SSS in ASCII digits, before 24:00.
TIME_REGEX = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9][.][0-9]{3}"

_INTEGER_PATTERN = re.compile(r"\s*[+-]?[0-9]+\s*")

# Longer than the span between any two dates, but well within the BIGINT range.
_MAX_INTERVAL_MS = 10_000_000 * DAY_MS


class SettingError(ValueError):
    """Raised when a report mode or setting is invalid."""


def parse_time(text: str, setting_name: str = "time") -> int:
    """Parse an ``HH:mm:ss.SSS`` string into milliseconds since midnight."""
    if not re.fullmatch(TIME_REGEX, text):
        raise SettingError(
            f"{setting_name} {text!r} is not a time of the form HH:mm:ss.SSS"
        )
    hours, minutes, seconds, millis = map(int, re.split("[:.]", text))
    return hours * HOUR_MS + minutes * MINUTE_MS + seconds * SECOND_MS + millis


@dataclass(frozen=True)
class Settings:
    """Report settings. Each is validated lazily, so an invalid value fails only if it is used.

    Attributes:
        pattern: Java regular expression to search for in the last word of each line.
        interval_minutes: Interval width. Intervals are aligned to ``start``.
        start: Exclusive lower bound of the time range, and the origin of the intervals.
        end: Exclusive upper bound of the time range.
        num_files: Maximum number of output files per report.
    """

    pattern: str = DEFAULT_PATTERN
    interval_minutes: int = 1
    start: str = "00:00:00.000"
    end: str = "23:59:59.666"
    num_files: int = 1

    @property
    def start_ms(self) -> int:
        return parse_time(self.start, "start")

    @property
    def end_ms(self) -> int:
        return parse_time(self.end, "end")

    @property
    def interval_ms(self) -> int:
        """Interval width in milliseconds. Oversized values are reduced by whole days, preserving time-of-day bounds."""
        if self.interval_minutes < 1:
            raise SettingError(
                f"interval_minutes must be at least 1, not {self.interval_minutes}"
            )
        width_ms = self.interval_minutes * MINUTE_MS
        return min(width_ms, _MAX_INTERVAL_MS + width_ms % DAY_MS)

    @classmethod
    def from_text(
        cls, raw_settings: Mapping[str, str | None], origin: str = "settings"
    ) -> Settings:
        """Parse raw user input, warning about each setting that falls back to its default.

        A setting falls back if it is None or, for numeric settings, not an integer.
        Settings missing from ``raw_settings`` use their defaults without a warning.
        """
        defaults = {field.name: field.default for field in fields(cls)}
        values, fallbacks = {}, []
        for name, text in raw_settings.items():
            value = text
            if text is not None and isinstance(defaults[name], int):
                value = int(Decimal(text)) if _INTEGER_PATTERN.fullmatch(text) else None
            if value is None or (name == "num_files" and value < 1):
                display_value = "not set" if text is None else repr(text)
                fallbacks.append(f"{name} is {display_value}, using {defaults[name]}")
            else:
                values[name] = value
        if fallbacks:
            logger.warning("%s: %s", origin, "; ".join(fallbacks))
        return cls(**values)


# Settings for the fleet's standard reports.
STANDARD = Settings(interval_minutes=5, start="11:04:23.777", end="15:48:08.258")
