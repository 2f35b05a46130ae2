"""Compute multiple numbered reports, each with its own date and settings, in a single scan of the logs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    broadcast,
    col,
    explode,
    get,
    isnotnull,
    lit,
    split,
    when,
    zeroifnull,
)

from logsluice.functions import clock, patterns, tokens
from logsluice.functions.rows import evaluate_once
from logsluice.jobs import modes
from logsluice.settings import LEVELS, Settings
from logsluice.sinks.report_files import ReportFolder, write_report_folders
from logsluice.sources.tables import literal_table
from logsluice.sources.workspace import materialize

_SETTINGS_SCHEMA = "day BIGINT, slot INT, mode INT, pattern INT, label_base INT, start_ms BIGINT, end_ms BIGINT, interval_ms BIGINT"


@dataclass(frozen=True)
class ReportSpec:
    """A report to write to the folder ``name``, covering the lines of ``log_date``, or all lines if None."""

    name: str
    mode: modes.ReportMode
    settings: Settings
    log_date: date | None = None

    @property
    def folder(self) -> ReportFolder:
        return self.mode.folder(self.name, self.settings.num_files)

    def needed(self, setting: str):
        """Return a setting's value, or None if the mode does not use it."""
        return getattr(self.settings, setting) if setting in self.mode.needs else None


def write_reports(lines_df: DataFrame, root: str, specs: Sequence[ReportSpec]) -> None:
    """Write each report in ``specs`` to its own new folder under ``root``.

    The settings are broadcast, so callers should pass at most a few hundred specs at a time.
    """
    if specs:
        folders = {slot: spec.folder for slot, spec in enumerate(specs)}
        write_report_folders(
            materialize(aggregate_reports(lines_df, specs)), root, folders
        )


def aggregate_reports(lines_df: DataFrame, specs: Sequence[ReportSpec]) -> DataFrame:
    """Return the key-value rows of all reports, tagged with ``slot``, an index into ``specs``.

    Each line is parsed once, matched once per pattern, and joined only to the specs for its day. Settings
    are passed as columns, so the generated code does not grow with the number of reports.
    """
    days = sorted({spec.log_date for spec in specs} - {None})
    regexes = sorted({spec.needed("pattern") for spec in specs} - {None})
    labels, label_offsets = _build_label_lookup(specs)
    settings_rows = (
        {
            "day": day_index,
            "slot": slot,
            "mode": spec.mode.number,
            "pattern": (
                regexes.index(spec.settings.pattern)
                if "pattern" in spec.mode.needs
                else None
            ),
            "label_base": label_offsets.get(slot),
            **{
                name: spec.needed(name)
                for name in ("start_ms", "end_ms", "interval_ms")
            },
        }
        for slot, spec in enumerate(specs)
        for day_index in (
            [1 + days.index(spec.log_date)] if spec.log_date else range(1 + len(days))
        )
    )
    joined_df = _extract_line_fields(lines_df, specs, days, regexes).join(
        broadcast(
            literal_table(lines_df.sparkSession, settings_rows, _SETTINGS_SCHEMA)
        ),
        "day",
    )
    agg_expr = when(_is_mode(modes.MAX_PAYLOAD_LENGTH), F.max("value")).otherwise(
        F.sum("value")
    )
    totals_df = (
        _compute_contributions(joined_df, labels)
        .groupBy("slot", "mode", "report_key")
        .agg(agg_expr.alias("report_value"))
    )
    return totals_df.drop("mode")


def _extract_line_fields(
    lines_df: DataFrame,
    specs: Sequence[ReportSpec],
    days: Sequence[date],
    regexes: Sequence[str],
) -> DataFrame:
    """Return each ``line`` covered by ``specs`` with ``level``, ``tod_ms``, ``hits`` (a flag per regex) and ``day``.

    ``day`` is the 1-based index of the line's date in ``days``, or 0 if the date is null or not listed.
    """
    dates = split(lit(" ".join(map(str, days))), " ").try_cast("array<date>")
    hits = (
        _build_date_filter([spec for spec in specs if spec.needed("pattern") == regex])
        & patterns.is_hit(regex, tokens.payload())
        for regex in regexes
    )
    parsed_fields = evaluate_once(
        day=zeroifnull(array_position(dates, col("log_date"))),
        level=tokens.level(),
        tod_ms=tokens.time_of_day(),
        hits=array(*hits).cast("array<boolean>"),
    )
    return lines_df.filter(_build_date_filter(specs)).select("line", parsed_fields)


def _compute_contributions(joined_df: DataFrame, labels: Sequence[str]) -> DataFrame:
    """Explode each (line, spec) pair into zero or more rows with a ``report_key`` and ``value`` to aggregate."""
    is_distribution = _is_mode(modes.LEVEL_DISTRIBUTION)
    is_intervals = _is_mode(modes.ERROR_INTERVALS)
    is_token_counts = _is_mode(modes.LEVEL_TOKEN_COUNTS)
    is_max_length = _is_mode(modes.MAX_PAYLOAD_LENGTH)
    level = col("level")
    tod_ms = col("tod_ms")
    start_ms = col("start_ms")
    is_hit = get("hits", "pattern")
    label = clock.lookup_label(
        labels, col("label_base") + clock.legacy_bucket(start_ms, col("interval_ms"))
    )
    keys = (
        when(is_token_counts, tokens.all_tokens())
        .when(
            (is_distribution & tod_ms.isNotNull()) | (is_max_length & is_hit),
            array(level),
        )
        .when(is_intervals & is_hit & (level == "ERROR"), array(label))
    )
    value = (
        when(
            is_distribution,
            (is_hit & clock.is_strictly_between(start_ms, col("end_ms"))).cast("long"),
        )
        .when(is_max_length, tokens.utf16_length(tokens.payload()))
        .otherwise(1)
    )
    return (
        joined_df.withColumn("report_key", explode(keys))
        .filter(
            isnotnull("report_key")
            & (~is_token_counts | col("report_key").isin(*LEVELS))
        )
        .withColumn("value", value)
    )


def _is_mode(mode: modes.ReportMode) -> Column:
    return col("mode") == mode.number


def _build_date_filter(specs: Sequence[ReportSpec]) -> Column:
    """Return a predicate that is true if any spec covers the line's date."""
    days = {spec.log_date for spec in specs}
    return lit(True) if None in days else col("log_date").isin(sorted(days))


def _build_label_lookup(
    specs: Sequence[ReportSpec],
) -> tuple[list[str], dict[int, int]]:
    """Return all interval labels used by ``specs`` and the offset of each slot's bucket 0 in that list."""
    labels = []
    offset_by_settings = {}
    offset_by_slot = {}
    for slot, spec in enumerate(specs):
        if spec.mode is modes.ERROR_INTERVALS:
            if spec.settings not in offset_by_settings:
                label_by_bucket = clock.interval_labels(spec.settings, short=True)
                offset_by_settings[spec.settings] = len(labels) - min(label_by_bucket)
                labels += label_by_bucket.values()
            offset_by_slot[slot] = offset_by_settings[spec.settings]
    return labels, offset_by_slot
