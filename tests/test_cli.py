"""Test the command-line interface."""

from logsluice.cli import main
from logsluice.jobs.ingest import LogWarehouse
from logsluice.jobs.repair import RawLog
from tests import golden
from tests.support import DAY, NOON, read_file_lines, make_log_file_rows, write_parquet


def run(*args):
    return main([str(arg) for arg in args])


def test_report_command_writes_output_and_refuses_overwrite(spark, tmp_path, capsys):
    (tmp_path / "a.log").write_text("\n".join(golden.LOG_LINES))
    command = (
        "report",
        tmp_path / "a.log",
        tmp_path / "out",
        2,
        "--start=11:04:23.777",
        "--interval-minutes=5",
    )
    assert run(*command) == 0
    assert read_file_lines(tmp_path / "out") == [golden.EXPECTED_REPORTS[2]]
    assert run(*command) == 2
    assert "exists already" in capsys.readouterr().err


def test_job_reruns_skip_processed_input(spark, tmp_path, capsys):
    lines_dir = tmp_path / "lines"
    refetched_path = tmp_path / "reads.parquet"
    lines_dir.mkdir()
    write_parquet(lines_dir / "1.parquet", make_log_file_rows(golden.LOG_LINES))
    write_parquet(
        refetched_path, [(2, 0, "alpha", DAY, NOON, "found")], "refetched_lines"
    )
    for n_reports, n_days in ((4, 1), (0, 0)):
        for job in ("backfill", "totals", "ingest"):
            assert run(job, lines_dir, tmp_path / job) == 0
        assert run("repair", lines_dir, refetched_path, tmp_path / "raw") == 0
        assert run("stream", "level-token-counts", lines_dir, tmp_path / "live") == 0
        stdout = capsys.readouterr().out
        assert (
            f"wrote {n_reports} reports\nmerged {n_days} days" in stdout
            and "|alpha|ERROR|  8|" in stdout
        )
    assert LogWarehouse(spark, str(tmp_path / "ingest")).logs.read().count() == len(
        golden.LOG_LINES
    )
    assert (
        RawLog(spark, str(tmp_path / "raw")).read().count() == len(golden.LOG_LINES) + 1
    )
    assert run("ingest", refetched_path, tmp_path / "ingest") == 2


def test_restates_reports_and_expires_old_days(spark, tmp_path, capsys):
    lines_path = tmp_path / "lines.parquet"
    refetched_path = tmp_path / "reads.parquet"
    write_parquet(lines_path, make_log_file_rows(golden.LOG_LINES))
    write_parquet(
        refetched_path,
        [(2, 0, "alpha", DAY, NOON, "one more ERROR")],
        "refetched_lines",
    )
    assert run("restate", lines_path, refetched_path, tmp_path / "daily") == 0
    assert (
        run(
            "expire",
            lines_path,
            tmp_path / "tiers",
            "--run-date=2025-03-11",
            "--keep-days=1",
        )
        == 0
    )
    assert capsys.readouterr().out == "1 corrections on record\nexpired 1 days\n"


def test_lists_and_runs_named_queries(spark, fleet_dir, tmp_path, capsys):
    assert run("list") == 0
    assert "level_message_counts" in capsys.readouterr().out
    assert (
        run("query", "level_message_counts", fleet_dir, "--output", tmp_path / "counts")
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "counts")).columns == ["level", "n"]
