"""The four report modes: their computations, required settings and output formats."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from logsluice.functions import patterns, tokens
from logsluice.operators import intervals, levels
from logsluice.operators.ordering import KeyOrder
from logsluice.settings import SettingError, Settings
from logsluice.sinks.report_files import ReportFolder


@dataclass(frozen=True)
class ReportMode:
    """Definition of a two-column report type.

    Attributes:
        number: User-facing mode number.
        compute: Computes the report from valid, parsed lines.
        usable: Predicate for valid lines, or None to accept all. Invalid lines are dropped, or fail a strict run.
        needs: Names of the required ``Settings`` attributes.
        separator: Delimiter between key and value in the output files.
        key_order: Sort order of the keys within a file.
    """

    number: int
    compute: Callable[[DataFrame, Settings], DataFrame]
    usable: Callable[[], Column] | None
    needs: tuple[str, ...]
    separator: str
    key_order: KeyOrder = "key"

    def folder(self, name: str, num_files: int = 1) -> ReportFolder:
        """Return this mode's output layout for the folder ``name``."""
        return ReportFolder(
            name, self.separator, self.key_order == "length_key", num_files
        )


LEVEL_DISTRIBUTION = ReportMode(
    number=1,
    compute=levels.level_distribution,
    usable=tokens.is_entry,
    needs=("pattern", "start_ms", "end_ms"),
    separator="\t",
)
ERROR_INTERVALS = ReportMode(
    number=2,
    compute=intervals.error_intervals,
    usable=tokens.is_entry,
    needs=("pattern", "start_ms", "interval_ms"),
    separator=",",
)
LEVEL_TOKEN_COUNTS = ReportMode(
    number=3,
    compute=lambda lines, _: levels.level_token_counts(lines),
    usable=None,
    needs=(),
    separator=",",
    key_order="length_key",
)
MAX_PAYLOAD_LENGTH = ReportMode(
    number=4,
    compute=lambda logs, settings: levels.max_payload_length(logs, settings.pattern),
    usable=tokens.has_level,
    needs=("pattern",),
    separator="\t",
)

MODES = {
    mode.number: mode
    for mode in (
        LEVEL_DISTRIBUTION,
        ERROR_INTERVALS,
        LEVEL_TOKEN_COUNTS,
        MAX_PAYLOAD_LENGTH,
    )
}


def get_validated_mode(
    spark: SparkSession, number: int | None, settings: Settings
) -> ReportMode:
    """Look up a mode by number. Raises ``SettingError`` if it is unknown or a required setting is invalid."""
    if number not in MODES:
        raise SettingError(
            f"mode must be one of {', '.join(map(str, MODES))}, not {number}"
        )
    mode = MODES[number]
    required_settings = {name: getattr(settings, name) for name in mode.needs}
    if "pattern" in required_settings and (
        pattern_error := patterns.get_pattern_error(spark, settings.pattern)
    ):
        raise SettingError(pattern_error)
    return mode
