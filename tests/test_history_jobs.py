"""Test report restatement and log retention: incremental updates, idempotency and crash recovery."""

from datetime import date, timedelta

import pytest

from logsluice import STANDARD
from logsluice.jobs.restatement import DailyReports
from logsluice.jobs.retention import TieredLog
from logsluice.plans import stored
from logsluice.sinks import report_files
from logsluice.sinks.day_table import DayTable
from logsluice.sources.filesystem import Folder
from tests.support import (
    DAY,
    HIT,
    NOON,
    Stopped,
    assert_rows_equal,
    entry,
    make_table_df,
    make_log_file_rows,
    read_table,
    snapshot_file_mtimes,
    run_reference_sql,
    inject_failure,
    write_tables,
)

NEXT_DAY = DAY + timedelta(days=1)
LATER = NOON + timedelta(hours=1)


def reference_daily_metrics(data_dir, lines):
    data_dir.mkdir()
    return {
        row[:3]: row[3]
        for row in run_reference_sql(
            "backfill_daily_reports", write_tables(data_dir, {"log_lines": lines})
        )[1]
    }


def reference_restatement(data_dir, tmp_dir):
    original_rows = {row[:2]: row for row in read_table(data_dir, "log_lines")}
    refetched_rows = [
        row
        for row in read_table(data_dir, "refetched_lines")
        if row.line is not None and row.log_date
    ]
    date_by_key = {
        row[:2]: row.log_date
        for row in [
            *sorted(refetched_rows, key=lambda row: row.log_date, reverse=True),
            *original_rows.values(),
        ]
    }
    repaired_rows = run_reference_sql("upsert_refetched_lines", data_dir)[1]
    old_metrics = reference_daily_metrics(tmp_dir / "old", original_rows.values())
    new_metrics = reference_daily_metrics(
        tmp_dir / "new",
        [
            (*row[:2], None, date_by_key.get(row[:2]), NOON, row[2])
            for row in repaired_rows
        ],
    )

    def classify_change(key):
        if key not in old_metrics or key not in new_metrics:
            return "added" if key in new_metrics else "removed"
        return "same" if old_metrics[key] == new_metrics[key] else "changed"

    return [
        (*key, old_metrics.get(key), new_metrics.get(key), classify_change(key))
        for key in old_metrics | new_metrics
    ]


@pytest.mark.parametrize("data", ["fleet_dir", "awkward_dir"])
def test_restated_metrics_match_full_recompute_of_repaired_log(
    spark, request, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    assert_rows_equal(
        stored.restate_daily_reports(spark, data_dir),
        reference_restatement(data_dir, tmp_path),
    )


def test_restatement_rewrites_only_changed_days_and_is_idempotent(
    spark, tmp_path, monkeypatch
):
    warn_line = entry("12:00:00.000", "WARN")
    info_line = entry("12:00:00.000", "INFO", "fine")
    daily_reports = DailyReports(spark, str(tmp_path), STANDARD)
    daily_reports.publish(
        make_table_df(
            spark,
            make_log_file_rows([warn_line])
            + make_log_file_rows([warn_line], file_id=2, log_date=NEXT_DAY),
        )
    )
    published_mtimes = snapshot_file_mtimes(tmp_path / "reports" / "revision=0")
    refetched_df = make_table_df(
        spark,
        [
            (1, 0, "alpha", DAY, LATER, info_line),
            (2, 0, "alpha", NEXT_DAY, LATER, warn_line),
        ],
        "refetched_lines",
    )

    inject_failure(monkeypatch, report_files, "_arranged_in_files", call=2)
    with pytest.raises(Stopped):
        daily_reports.restate(refetched_df)
    assert_rows_equal(
        daily_reports.figures(days=[DAY]), [(DAY, 1, "INFO", 0), (DAY, 3, "WARN", 1)]
    )

    DailyReports(spark, str(tmp_path), STANDARD).restate(refetched_df)
    expected_corrections = [
        (1, "WARN", 1, None, "removed"),
        (1, "INFO", None, 0, "added"),
        (3, "WARN", 1, None, "removed"),
        (3, "INFO", None, 1, "added"),
        (4, "WARN", len(HIT), None, "removed"),
    ]
    assert_rows_equal(
        daily_reports.corrections.read(),
        [(1, DAY, *row) for row in expected_corrections],
    )
    assert [path.name for path in tmp_path.glob("reports/revision=1/*")] == [
        f"log_date={DAY}"
    ]
    assert snapshot_file_mtimes(tmp_path / "reports" / "revision=0") == published_mtimes

    mtimes_before = snapshot_file_mtimes(tmp_path)
    daily_reports.restate(refetched_df)
    assert snapshot_file_mtimes(tmp_path) == mtimes_before


@pytest.mark.parametrize(
    ("owner", "method"), [(Folder, "mark_finished"), (DayTable, "drop")]
)
def test_expiry_deletes_old_lines_and_preserves_metrics(
    spark, tmp_path, monkeypatch, owner, method
):
    days = [date(2025, 3, day_of_month) for day_of_month in (8, 9, 10)]
    rows_by_file = [
        make_log_file_rows(
            [entry("12:00:00.000"), None], file_id, None, None if day == DAY else day
        )
        for file_id, day in enumerate(days)
    ]
    tiered_log = TieredLog(spark, str(tmp_path))
    lines_df = make_table_df(spark, sum(rows_by_file, []) * 2)

    def build_expected_counts(*tiers):
        level_metrics = [("ERROR", 1, 1, len(HIT)), (None, 1, 0, None)]
        return [
            (day, None, level, tier, *metrics)
            for day, tier in zip(days, tiers)
            for level, *metrics in level_metrics
        ]

    tiered_log.store(lines_df)
    latest_partition_mtimes = snapshot_file_mtimes(
        tmp_path / "lines" / f"log_date={days[2]}"
    )
    inject_failure(monkeypatch, owner, method)
    with pytest.raises(Stopped):
        tiered_log.expire(date(2025, 3, 14), keep_days=5)
    assert_rows_equal(
        tiered_log.level_counts(),
        build_expected_counts("raw" if owner is Folder else "summary", "raw", "raw"),
    )

    tiered_log.expire(date(2025, 3, 14), keep_days=5)
    mtimes_before = snapshot_file_mtimes(tmp_path)
    tiered_log.store(lines_df)
    assert (
        tiered_log.expire(date(2025, 3, 14), keep_days=5) == []
        and snapshot_file_mtimes(tmp_path) == mtimes_before
    )

    reopened_log = TieredLog(spark, str(tmp_path))
    assert reopened_log.expire(date(2025, 3, 15), keep_days=5) == [days[1]]
    assert_rows_equal(
        reopened_log.level_counts(), build_expected_counts("summary", "summary", "raw")
    )
    assert snapshot_file_mtimes(
        tmp_path / "lines"
    ) == latest_partition_mtimes | snapshot_file_mtimes(
        tmp_path / "lines" / "_superseded" / f"log_date={days[1]}"
    )
