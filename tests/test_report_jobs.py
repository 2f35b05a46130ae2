"""End-to-end tests for the report modes: single runs, report requests, daily backfills and archive merges."""

import gzip
from collections import defaultdict
from dataclasses import asdict
from datetime import date, datetime, timedelta

import pytest

from logsluice import STANDARD, SettingError, Settings
from logsluice.jobs.archive import merge_archived_reports
from logsluice.jobs.backfill import backfill_daily_reports
from logsluice.jobs.report import run_report
from logsluice.jobs.requests import run_requests
from logsluice.plans import reports
from logsluice.sinks.report_files import read_report
from logsluice.sources.filesystem import Folder
from logsluice.sources.tables import load_table
from tests import golden
from tests.support import (
    DAY,
    HIT,
    NOON,
    Stopped,
    assert_rows_equal,
    entry,
    fields,
    read_file_lines,
    make_table_df,
    make_log_file_rows,
    find_java_matches,
    read_table,
    snapshot_file_mtimes,
    inject_failure,
    utf16_length,
)

# Synthetic malformed lines. Mode 4 accepts the last one because it does not need a timestamp.
MALFORMED_LINES = ["", "\tat a.B.c(B.java:1)", entry("9:00", "FATAL")]


@pytest.fixture
def log_folder(tmp_path):
    folder = tmp_path / "logs"
    folder.mkdir()
    (folder / "a.log").write_bytes("\r\n".join(golden.LOG_LINES[:6]).encode())
    (folder / "b.log.gz").write_bytes(
        gzip.compress("\n".join(golden.LOG_LINES[6:]).encode())
    )
    return folder


@pytest.mark.parametrize("mode", golden.EXPECTED_REPORTS)
def test_each_mode_writes_its_report(spark, log_folder, tmp_path, mode):
    run = run_report(
        spark, str(log_folder), str(tmp_path / "out"), mode, STANDARD, strict=True
    )
    assert read_file_lines(tmp_path / "out") == [golden.EXPECTED_REPORTS[mode]]
    assert (tmp_path / "out" / "_SUCCESS").exists()
    assert run.n_dropped == 0


@pytest.mark.parametrize(
    ("mode", "pattern", "n_dropped"),
    [(1, HIT, 3), (2, "absent", 3), (3, HIT, 0), (4, HIT, 2)],
)
def test_malformed_lines_are_dropped_and_counted(
    spark, log_folder, tmp_path, mode, pattern, n_dropped
):
    (log_folder / "c.log").write_text("\n".join(MALFORMED_LINES))
    assert (
        run_report(
            spark, str(log_folder), str(tmp_path / "out"), mode, Settings(pattern)
        ).n_dropped
        == n_dropped
    )


@pytest.mark.parametrize("mode", [1, 2, 4])
def test_strict_run_fails_and_reports_the_malformed_line(
    spark, log_folder, tmp_path, mode
):
    (log_folder / "c.log").write_text(MALFORMED_LINES[1])
    with pytest.raises(Exception, match=r"too_few_tokens.*c\.log.*B\.java"):
        run_report(spark, str(log_folder), str(tmp_path / "out"), mode, strict=True)
    assert not (tmp_path / "out" / "_SUCCESS").exists()


@pytest.mark.parametrize(
    ("mode", "settings", "reason"),
    [
        (5, Settings(), "mode must be"),
        (1, Settings(end="17:00"), "end '17:00'"),
        (2, Settings(interval_minutes=0), "at least 1"),
        (3, Settings(num_files=0), "at least 1"),
        (4, Settings(pattern="[a"), "no valid regular expression"),
    ],
)
def test_invalid_arguments_are_rejected_before_any_write(
    spark, log_folder, tmp_path, mode, settings, reason
):
    with pytest.raises(SettingError, match=reason):
        run_report(spark, str(log_folder), str(tmp_path / "out"), mode, settings)
    assert not (tmp_path / "out").exists()


def test_arbitrarily_large_intervals_are_not_clamped(spark, tmp_path):
    raw_values = ["1000000000000", "-1000000000000", "1" + "0" * 30]
    requests = [
        (request_id, None, 2, None, minutes, None, None, raw_values[2])
        for request_id, minutes in enumerate(raw_values)
    ]
    run = run_requests(
        make_table_df(spark, make_log_file_rows([entry("12:00:00.000")])),
        make_table_df(spark, requests, "report_requests"),
        str(tmp_path),
    )
    # For n >= 5, 10^n minutes modulo one day is 640 minutes (10:40).
    assert_rows_equal(
        run.reports, [(0, 2, "00:00 - 10:40", 1), (2, 2, "00:00 - 10:40", 1)]
    )
    assert "must be at least 1" in run.refused[1]


def test_empty_report_still_writes_a_file(spark, tmp_path):
    run_requests(
        make_table_df(spark, []),
        make_table_df(spark, [(1, None, 3, *[None] * 5)], "report_requests"),
        str(tmp_path),
    )
    assert read_file_lines(tmp_path / "request_id=1" / "report_mode=3") == [[]]


def reference_report(texts, mode, settings):
    def format_boundary(n_intervals):
        boundary = datetime(2025, 1, 1) + timedelta(
            milliseconds=settings.start_ms + n_intervals * settings.interval_ms
        )
        precision = (
            "milliseconds"
            if boundary.microsecond
            else "seconds" if boundary.second else "minutes"
        )
        return boundary.time().isoformat(precision)

    values_by_key = defaultdict(list)
    for text in filter(None, texts):
        tod_ms, level, payload, is_entry = fields(text)
        is_match = mode != 3 and bool(find_java_matches(payload, settings.pattern))
        if mode == 1 and is_entry:
            values_by_key[level].append(
                is_match and settings.start_ms < tod_ms < settings.end_ms
            )
        if mode == 2 and is_entry and is_match and level == "ERROR":
            interval_index = (
                int((tod_ms - settings.start_ms) / settings.interval_ms) or 1
            )
            values_by_key[
                f"{format_boundary(interval_index - 1)} - {format_boundary(interval_index)}"
            ].append(1)
        if mode == 3:
            for token in {"DEBUG", "INFO", "WARN", "ERROR"}.intersection(
                text.split(" ")
            ):
                values_by_key[token].append(text.split(" ").count(token))
        if mode == 4 and is_match and level is not None:
            values_by_key[level].append(utf16_length(payload))
    return [
        (key, max(values) if mode == 4 else sum(values))
        for key, values in values_by_key.items()
    ]


def reference_requested_reports(data_dir, refused):
    lines = read_table(data_dir, "log_lines")
    for request_id, day, mode, *raw_settings in read_table(data_dir, "report_requests"):
        if request_id not in refused:
            settings = Settings.from_text(dict(zip(asdict(Settings()), raw_settings)))
            texts = [row.line for row in lines if day in (None, row.log_date)]
            yield from (
                (request_id, mode, *row)
                for row in reference_report(texts, mode, settings)
            )


def test_fleet_requests_match_reference_reports(spark, fleet_dir):
    assert_rows_equal(
        reports.run_report(spark, fleet_dir),
        reference_requested_reports(fleet_dir, refused=range(16, 21)),
    )


def test_edge_case_requests_are_processed_or_rejected_with_a_reason(
    spark, awkward_dir, tmp_path, caplog
):
    lines, requests = (
        load_table(spark, awkward_dir, name)
        for name in ("log_lines", "report_requests")
    )
    run = run_requests(lines, requests, str(tmp_path), per_scan=8)
    assert_rows_equal(
        run.reports, reference_requested_reports(awkward_dir, refused=range(13, 19))
    )
    assert sorted(run.refused) == list(range(13, 19))
    assert "start '9:00' is not a time" in run.refused[17]
    assert "interval_minutes is 'five', using 1" in caplog.text

    assert len(list(tmp_path.glob("request_id=*/*/_SUCCESS"))) == 13
    assert len(read_file_lines(tmp_path / "request_id=3" / "report_mode=2")) == 1
    shards = read_file_lines(tmp_path / "request_id=4" / "report_mode=2")
    assert len(shards) == 4 and all(texts == sorted(texts) for texts in shards)
    with pytest.raises(FileExistsError):
        run_requests(lines, requests, str(tmp_path))


@pytest.fixture
def two_days(spark):
    next_day_rows = make_log_file_rows(
        [entry("12:00:00.000", "INFO", "calm")], 2, log_date=DAY + timedelta(1)
    )
    return make_table_df(
        spark,
        make_log_file_rows(golden.LOG_LINES)
        + next_day_rows
        + make_log_file_rows(golden.LOG_LINES[:3], 3, log_date=None),
    )


def test_backfill_writes_every_day_and_mode(spark, two_days, tmp_path):
    run = backfill_daily_reports(two_days, str(tmp_path), STANDARD)
    assert run.n_undated == 3
    assert len(run.written) == len(list(tmp_path.glob("*/*/_SUCCESS"))) == 8
    for mode, texts in golden.EXPECTED_REPORTS.items():
        assert read_file_lines(
            tmp_path / f"log_date={DAY}" / f"report_mode={mode}"
        ) == [texts]


def test_backfill_retry_writes_only_incomplete_partitions(
    spark, two_days, tmp_path, monkeypatch
):
    expected = backfill_daily_reports(
        two_days, str(tmp_path / "whole"), STANDARD
    ).reports.collect()
    root = tmp_path / "stopped"
    inject_failure(monkeypatch, Folder, "mark_finished", call=3)
    with pytest.raises(Stopped):
        backfill_daily_reports(two_days, str(root), STANDARD, days_per_scan=1)
    committed_mtimes = {
        marker.parent: snapshot_file_mtimes(marker.parent)
        for marker in root.glob("*/*/_SUCCESS")
    }
    (uncommitted_folder,) = set(root.glob("log_date=*/report_mode=*")) - set(
        committed_mtimes
    )
    (uncommitted_folder / "part-stray.csv").write_text("STRAY\t1\n")

    run = backfill_daily_reports(two_days, str(root), STANDARD)
    assert_rows_equal(run.reports, expected)
    assert len(run.written) == 8 - len(committed_mtimes) == 5
    assert all(
        snapshot_file_mtimes(folder) == mtimes
        for folder, mtimes in committed_mtimes.items()
    )
    assert list(root.glob("_unfinished/**/part-stray.csv"))
    assert backfill_daily_reports(two_days, str(root), STANDARD).written == []


def test_archived_reports_are_merged_and_malformed_lines_quarantined(spark, tmp_path):
    runs = [
        (1, "alpha", DAY, 3, NOON, ["INFO,100"]),
        (2, "alpha", DAY, 3, NOON, ["ERROR,1", "INFO,2", "INFO\t9", "WARN,-4", None]),
        (3, "alpha", DAY, 3, None, ["INFO,100"]),
        (4, None, DAY, 3, NOON, ["INFO,3"]),
        (5, "alpha", DAY, 4, NOON, ["INFO\t20"]),
        (7, "alpha", DAY, 1, NOON, ["\ufeffA\t1", "\ufeffB\t2"]),
        (6, "alpha", date(2025, 2, 1), 4, NOON, ["INFO\t30"]),
    ]
    merge_result = merge_archived_reports(
        make_table_df(spark, runs, "report_archive"), str(tmp_path)
    )
    assert read_file_lines(tmp_path / "reports" / "report_mode=3") == [
        ["INFO,5", "ERROR,1"]
    ]
    assert read_file_lines(tmp_path / "reports" / "report_mode=4") == [["INFO\t30"]]
    bom_report = read_report(
        spark, str(tmp_path / "reports" / "report_mode=1"), "key STRING, n BIGINT", "\t"
    )
    assert_rows_equal(bom_report, [("\ufeffA", 1), ("\ufeffB", 2)])
    assert len(list(tmp_path.glob("reports/*/_SUCCESS"))) == 4
    rejected = [
        (2, 3, "INFO\t9", "no_separator"),
        (2, 3, "WARN,-4", "bad_number"),
        (2, 3, None, "null_line"),
    ]
    assert_rows_equal(merge_result.rejected, rejected)
