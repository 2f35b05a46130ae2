"""Test streaming jobs against their reference SQL across multiple batches, restarts and failures."""

import os
from datetime import timedelta
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from logsluice import STANDARD, SettingError, Settings
from logsluice.plans import live
from logsluice.plans.inputs import load_lines
from logsluice.sources import workspace
from logsluice.streaming import reports
from logsluice.streaming.alerts import ErrorAlerts
from logsluice.streaming.bursts import ErrorBursts
from logsluice.streaming.closed_intervals import ClosedErrorIntervals
from logsluice.streaming.escalations import WarningEscalations
from logsluice.streaming.ingest import IngestJob
from logsluice.streaming.job import STATE_PARTITIONS_OPTION, read_line_stream
from logsluice.streaming.registry import InstanceRegistry
from logsluice.streaming.replay import replay_in_collection_order
from tests.support import (
    HIT,
    NOON,
    Line,
    Stopped,
    assert_rows_equal,
    entry,
    run_reference_sql,
    inject_failure,
    write_parquet,
)

# Job name -> (job class, method name and call number of the last directory operation in a batch).
JOBS = {
    "stream_level_distribution": (reports.LevelDistribution, "mark_finished", 1),
    "stream_error_intervals": (reports.ErrorIntervals, "mark_finished", 1),
    "stream_level_token_counts": (reports.LevelTokenCounts, "mark_finished", 1),
    "stream_max_payload_length": (reports.MaxPayloadLength, "mark_finished", 1),
    "stream_ingest_logs": (IngestJob, "adopt", 8),
    "stream_error_alerts": (ErrorAlerts, "mark_finished", 1),
    "stream_error_bursts": (ErrorBursts, "mark_finished", 1),
    "stream_warning_escalations": (WarningEscalations, "mark_finished", 1),
    "stream_instance_registry": (InstanceRegistry, "mark_finished", 1),
    "stream_closed_error_intervals": (ClosedErrorIntervals, "mark_finished", 3),
}


class StreamJobHarness:
    """Feeds input files to a job. Each run starts a new query on the same directory to simulate a restart."""

    def __init__(self, spark, folder, job_factory):
        self._spark = spark
        self._folder = folder
        self._job_type = job_factory
        self._inbox = folder / "inbox"
        self._inbox.mkdir()

    def new_job(self):
        return self._job_type(self._spark, str(self._folder / "job"), STANDARD)

    def put(self, lines):
        write_parquet(
            self._inbox / f"{len(list(self._inbox.iterdir()))}.parquet", lines
        )

    def stream(self):
        return read_line_stream(self._spark, str(self._inbox))

    def deliver(self, lines):
        self.put(lines)
        return self.new_job().catch_up(self.stream())


def after_noon(minutes):
    return NOON + timedelta(minutes=minutes)


def make_line_at(minute, level="ERROR", collected=None):
    event_time = after_noon(minute)
    collected_at = event_time if collected is None else after_noon(collected)
    return Line(
        1,
        minute * 100,
        "alpha",
        event_time.date(),
        collected_at,
        entry(event_time, level),
    )


def test_running_job_updates_result_after_each_batch(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, reports.LevelDistribution)
    job = harness.new_job()
    query = job.start(harness.stream(), every="100 milliseconds")
    try:
        for count in (1, 2):
            write_parquet(tmp_path / "draft.parquet", [make_line_at(count)])
            (tmp_path / "draft.parquet").rename(tmp_path / "inbox" / f"{count}.parquet")
            query.processAllAvailable()
            assert_rows_equal(job.result(), [("ERROR", count)])
    finally:
        query.stop()


def test_processes_file_with_old_modification_time(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, reports.LevelDistribution)
    harness.deliver([make_line_at(0)])
    harness.put([make_line_at(1)])
    os.utime(tmp_path / "inbox" / "1.parquet", (NOON.timestamp(),) * 2)
    assert_rows_equal(harness.deliver([make_line_at(2)]), [("ERROR", 3)])


def test_batch_cleans_up_intermediate_tables(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(workspace, "shared_root", lambda _: str(tmp_path / "shared"))
    result = StreamJobHarness(spark, tmp_path, WarningEscalations).deliver(
        [make_line_at(1, "WARN"), make_line_at(2)]
    )
    assert_rows_equal(result, [(1, 100, HIT, 60_000)])
    assert not list((tmp_path / "shared" / "logsluice").iterdir())


def test_rejects_invalid_pattern_before_stream_starts(spark, tmp_path):
    with pytest.raises(SettingError):
        ErrorAlerts(spark, str(tmp_path), Settings(pattern="[a"))


def test_finalized_intervals_ignore_late_lines(spark, tmp_path):
    harness = StreamJobHarness(
        spark, tmp_path, partial(reports.ErrorIntervals, final_after="2 hours")
    )
    harness.deliver([make_line_at(0), make_line_at(200), make_line_at(300)])
    result = harness.deliver([make_line_at(1), make_line_at(201)])
    assert [row.n for row in result.orderBy("window_start").collect()] == [1, 2, 1]


def test_alerts_aggregate_batches_across_midnight_and_ignore_duplicates(
    spark, tmp_path
):
    harness = StreamJobHarness(spark, tmp_path, ErrorAlerts)
    first_batch = [make_line_at(minute) for minute in (710, 711, 712, 713)]
    assert_rows_equal(harness.deliver(first_batch), [])
    assert_rows_equal(harness.deliver(first_batch), [])
    assert_rows_equal(
        harness.deliver([make_line_at(724)]), [("alpha", after_noon(710), 5, 5)]
    )
    assert_rows_equal(
        harness.deliver([make_line_at(716, "INFO"), make_line_at(725)]),
        [("alpha", after_noon(710), 5, 6)],
    )


def test_late_lines_merge_bursts_and_update_start_time(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, ErrorBursts)

    def make_burst_rows(*spans):
        return [
            ("alpha", after_noon(start), after_noon(end), n) for start, end, n in spans
        ]

    assert_rows_equal(
        harness.deliver([make_line_at(5), make_line_at(15), make_line_at(21)]),
        make_burst_rows((5, 5, 1), (15, 15, 1), (21, 21, 1)),
    )
    assert_rows_equal(
        harness.deliver([make_line_at(10), make_line_at(5)]),
        make_burst_rows((5, 15, 4), (21, 21, 1)),
    )
    assert_rows_equal(
        harness.deliver([make_line_at(0)]), make_burst_rows((0, 15, 5), (21, 21, 1))
    )


def test_detects_escalation_across_midnight_regardless_of_arrival_order(
    spark, tmp_path
):
    harness = StreamJobHarness(spark, tmp_path, WarningEscalations)
    assert_rows_equal(harness.deliver([make_line_at(725)]), [])
    assert_rows_equal(
        harness.deliver([make_line_at(715, "WARN")]), [(1, 71500, HIT, 600_000)]
    )
    assert_rows_equal(harness.deliver([make_line_at(721)]), [(1, 71500, HIT, 360_000)])


def test_publishes_window_once_after_collection_time_passes_deadline(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, ClosedErrorIntervals)
    clock_skewed_line = make_line_at(600, collected=2)
    assert_rows_equal(
        harness.deliver(
            [make_line_at(1), clock_skewed_line, make_line_at(2, collected=15)]
        ),
        [],
    )
    assert_rows_equal(harness.deliver([make_line_at(16, "INFO")]), [(NOON, 2, 0)])
    out_of_order_line = make_line_at(4)
    assert_rows_equal(
        harness.deliver([make_line_at(3, collected=17), out_of_order_line]),
        [(NOON, 2, 2)],
    )

    job = harness.new_job()
    job.close_all()
    job.close_all()
    assert_rows_equal(
        harness.deliver([make_line_at(601, collected=18)]),
        [(NOON, 2, 2), (after_noon(600), 1, 1)],
    )
    assert_rows_equal(job.published.read(), [(NOON, 2), (after_noon(600), 1)])
    assert_rows_equal(
        job.late_hits.read().select("line"),
        [(make_line_at(minute).line,) for minute in (3, 4, 601)],
    )


def test_burst_spans_midnight(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, ErrorBursts)
    harness.deliver([make_line_at(714), make_line_at(723)])
    assert_rows_equal(
        harness.deliver([make_line_at(719)]),
        [("alpha", after_noon(714), after_noon(723), 3)],
    )


def test_state_partition_count_is_configurable(spark, tmp_path):
    spark.conf.set(STATE_PARTITIONS_OPTION, "3")
    try:
        StreamJobHarness(spark, tmp_path, reports.LevelDistribution).deliver(
            [make_line_at(0)]
        )
    finally:
        spark.conf.unset(STATE_PARTITIONS_OPTION)
    assert len(list(tmp_path.glob("job/_checkpoint/state/0/[0-9]"))) == 3


def test_closed_intervals_are_independent_of_input_file_layout(
    spark, fleet_dir, tmp_path
):
    load_lines(spark, fleet_dir).repartition(2, "file_id").write.parquet(
        str(tmp_path / "log_lines.parquet")
    )
    result = live.stream_closed_error_intervals(spark, str(tmp_path))
    assert_rows_equal(
        result, run_reference_sql("stream_closed_error_intervals", fleet_dir)[1]
    )
    assert (
        len(
            {
                path.split("/")[-2]
                for path in result.inputFiles()
                if "/late_hits/" in path
            }
        )
        > 1
    )


def test_interrupted_replay_resumes_in_order(spark, fleet_dir, tmp_path, monkeypatch):
    job = ClosedErrorIntervals(spark, str(tmp_path), STANDARD)
    lines = load_lines(spark, fleet_dir)
    inject_failure(monkeypatch, ClosedErrorIntervals, "_advance", call=2)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        replay_in_collection_order(job, lines, batch_lines=5_000, batch_days=30)
    replay_in_collection_order(job, lines, batch_lines=5_000, batch_days=30)
    job.close_all()
    assert len(list(tmp_path.glob("replay/inbox/[0-9]"))) == 4
    assert_rows_equal(
        job.result(), run_reference_sql("stream_closed_error_intervals", fleet_dir)[1]
    )
