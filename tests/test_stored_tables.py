"""Jobs that maintain stored tables must be idempotent, order-independent and recoverable after a failure."""

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, lit

from logsluice import STANDARD, SettingError
from logsluice.jobs.ingest import LogWarehouse
from logsluice.jobs.repair import RawLog
from logsluice.jobs.timeline import export_merged_timeline
from logsluice.jobs.totals import LevelTotals
from logsluice.operators.levels import level_distribution
from logsluice.plans.inputs import load_entries, load_lines
from logsluice.sinks.day_table import DayTable
from logsluice.sinks.stored_table import KeyedTable
from logsluice.sources.filesystem import Folder
from logsluice.sources.tables import SchemaError
from logsluice.sources.workspace import new_workspace_path
from tests import golden
from tests.support import (
    DAY,
    NOON,
    Stopped,
    assert_rows_equal,
    entry,
    read_file_lines,
    make_table_df,
    make_log_file_rows,
    reference_entries,
    snapshot_file_mtimes,
    run_reference_sql,
    inject_failure,
    make_df,
)

SCHEMA = "key STRING, n BIGINT"


def test_keyed_table_upserts_match_a_reference_dict_across_snapshots(spark, tmp_path):
    table, expected = (
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], max_layers=3),
        {},
    )
    steps = [
        {"a": 1, "b": 1, "z": -1},
        {"b": 2, "c": 2},
        {"a": -1, "b": 3},
        {"d": 4},
        {"a": 5, "c": -1},
        {},
    ]
    for step, changes in enumerate(steps):
        assert table.next_step() == step
        table.upsert(
            step,
            make_df(spark, changes.items(), SCHEMA),
            removed=col("n") < 0,
            note=f"#{step}",
        )
        table.upsert(step, make_df(spark, [("offered again", 0)], SCHEMA))
        expected = {key: n for key, n in (expected | changes).items() if n >= 0}
        assert_rows_equal(table.read(), expected.items())
        assert table.note() == f"#{step}"
    assert len({file.split("/")[-4] for file in table.read().inputFiles()}) == 2


def test_upsert_does_not_rewrite_base_files_or_other_partitions(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), SCHEMA, ["key"], partition=length("key"), max_layers=2
    )
    table.replace(
        0,
        spark.range(100_000).select(
            col("id").cast("string").alias("key"), col("id").alias("n")
        ),
    )
    files_before = set(table.read().inputFiles())
    for step, change in enumerate([("10001", -1), ("10002", 0), ("10003", 0)], 1):
        table.upsert(step, make_df(spark, [change], SCHEMA), removed=col("n") < 0)
    files_after = set(table.read().inputFiles())
    assert files_before < files_after and all(
        "/merged/part=5/" in path for path in files_after - files_before
    )
    assert_rows_equal(
        table.read([5]).filter("key < '10005'"),
        [("10000", 10000), ("10002", 0), ("10003", 0), ("10004", 10004)],
    )
    assert all("/part=2/" in path for path in table.read([2, 9]).inputFiles())


def test_keyed_table_aggregates_rows_across_steps_and_compactions(spark, tmp_path):
    table = KeyedTable(
        spark,
        str(tmp_path),
        SCHEMA,
        ["key"],
        combine=[F.sum("n").alias("n")],
        max_layers=2,
    )
    for step in range(4):
        table.upsert(step, make_df(spark, [("a", 1), (f"only {step}", step)], SCHEMA))
    assert_rows_equal(
        table.read(), [("a", 4), *((f"only {step}", step) for step in range(4))]
    )


def test_keyed_table_deletes_only_expired_folders_from_the_current_run(spark, tmp_path):
    earlier_run, this_run = (
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], retained_steps=1)
        for _ in range(2)
    )
    for step, table in enumerate([earlier_run, *[this_run] * 4]):
        table.replace(step, make_df(spark, [("a", step)], SCHEMA))
    assert sorted(int(folder.name.split("-")[0]) for folder in tmp_path.iterdir()) == [
        0,
        3,
        4,
    ]
    assert_rows_equal(this_run.read(), [("a", 4)])
    assert this_run.superseded() == [f"file:{min(tmp_path.iterdir())}"]


def test_workspace_paths_are_unique_and_under_the_checkpoint_dir(spark):
    first = new_workspace_path(spark, "job")
    second = new_workspace_path(spark, "job")
    assert first != second
    assert second.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_reports_read_the_ingested_table_and_malformed_lines_are_quarantined(
    spark, tmp_path
):
    warehouse = LogWarehouse(spark, str(tmp_path))
    warehouse.ingest(
        make_table_df(
            spark, make_log_file_rows([*golden.LOG_LINES, None, "cut off "]) * 2
        )
    )
    expected = [("DEBUG", 0), ("ERROR", 3), ("INFO", 1), ("TRACE", 1), ("WARN", 1)]
    assert_rows_equal(level_distribution(warehouse.logs.read(), STANDARD), expected)
    assert_rows_equal(
        level_distribution(
            spark.read.parquet(str(tmp_path / "logs" / f"log_date={DAY}")), STANDARD
        ),
        expected,
    )
    rejected = warehouse.quarantine.read().select("line", "reject_reason")
    assert_rows_equal(rejected, [(None, "blank"), ("cut off ", "too_few_tokens")])


def test_paths_with_glob_characters_are_rejected(spark, tmp_path):
    with pytest.raises(SettingError, match="glob"):
        LogWarehouse(spark, str(tmp_path / "logs[1]"))


def test_ingest_validates_the_schema_before_writing(spark, tmp_path):
    invalid_df = (
        make_table_df(spark, make_log_file_rows(golden.LOG_LINES))
        .drop("host")
        .withColumn("file_id", lit("one"))
    )
    with pytest.raises(
        SchemaError, match="file_id should be bigint but is string; host .* is missing"
    ):
        LogWarehouse(spark, str(tmp_path)).ingest(invalid_df)
    assert not snapshot_file_mtimes(tmp_path)


def test_ingest_resumes_an_interrupted_load_and_is_idempotent(
    spark, awkward_dir, tmp_path, monkeypatch
):
    warehouse = LogWarehouse(spark, str(tmp_path))
    lines = load_lines(spark, awkward_dir)
    inject_failure(monkeypatch, Folder, "adopt", call=4)
    with pytest.raises(Stopped):
        warehouse.ingest(lines)
    warehouse.ingest(lines)
    assert_rows_equal(
        warehouse.ledger(), run_reference_sql("ingest_logs", awkward_dir)[1]
    )
    mtimes_before = snapshot_file_mtimes(tmp_path)
    warehouse.ingest(lines)
    assert snapshot_file_mtimes(tmp_path) == mtimes_before


def test_ingest_writes_one_file_per_partition_but_splits_large_ones(
    spark, fleet_dir, many_tasks, configure, tmp_path
):
    configure("spark.sql.shuffle.partitions", "16")
    LogWarehouse(spark, str(tmp_path / "small")).ingest(load_lines(spark, fleet_dir))
    assert len(list(tmp_path.glob("small/**/*.parquet"))) == len(
        list(tmp_path.glob("small/*/log_date=*"))
    )

    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    LogWarehouse(spark, str(tmp_path / "large")).ingest(load_lines(spark, fleet_dir))
    assert (
        1 < len(list(tmp_path.glob("large/logs/log_date=2025-03-10/*/*.parquet"))) < 16
    )


def test_ingest_shuffles_each_line_once(spark, shuffled, tmp_path):
    lines = make_log_file_rows([entry("10:00:00.000")] * 1_000)
    warehouse = LogWarehouse(spark, str(tmp_path))
    warehouse.ingest(
        make_table_df(spark, [line._replace(file_id=n) for n, line in enumerate(lines)])
    )
    assert shuffled["rows"] == warehouse.logs.read().count() == 1_000


def test_ingest_deduplicates_heavily_repeated_lines_before_the_shuffle(
    spark, shuffled, configure, tmp_path
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "32k")
    lines = [
        line
        for file_id in (1, 2)
        for line in make_log_file_rows([entry("10:00:00.000")] * 50, file_id)
    ]
    warehouse = LogWarehouse(spark, str(tmp_path))
    warehouse.ingest(make_table_df(spark, lines + lines[:1] * 5_000))
    assert warehouse.logs.read().count() == 100 and shuffled["rows"] < 200


@pytest.mark.parametrize("task_size", ["64m", "400b"])
def test_ingest_handles_null_malformed_and_duplicate_rows(
    spark, many_tasks, configure, tmp_path, task_size
):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", task_size)
    # The malformed lines are synthetic test data.
    texts = [entry("00:00:01.000"), None, "", "cut off"]
    lines = make_log_file_rows(texts) + make_log_file_rows(
        texts, file_id=2, host=None, log_date=None
    )
    lines += [
        lines[0]._replace(line=entry("00:00:02.000")),
        lines[0]._replace(file_id=None, byte_offset=None),
    ]
    warehouse = LogWarehouse(spark, str(tmp_path))
    warehouse.ingest(make_table_df(spark, []))
    assert_rows_equal(warehouse.ledger(), [])
    warehouse.ingest(make_table_df(spark, lines * 2))
    rejected = [("blank", 2, 1, None, None), ("too_few_tokens", 1, 1, None, None)]
    stored = [(DAY, "stored", 3, 1, 1_000, 2_000), (None, "stored", 1, 1, 1_000, 1_000)]
    assert_rows_equal(
        warehouse.ledger(),
        [*stored, *((day, *row) for day in (DAY, None) for row in rejected)],
    )


@pytest.mark.parametrize("method", ["_add_load", "_retire"])
def test_interrupted_compaction_does_not_lose_or_duplicate_rows(
    spark, tmp_path, monkeypatch, method
):
    schema = "n BIGINT, log_date DATE"
    first_run, second_run = (DayTable(spark, str(tmp_path), schema) for _ in range(2))
    for n in range(3):
        first_run.append(make_df(spark, [(n, DAY)], schema))
    inject_failure(
        monkeypatch, DayTable, method, call=1 if method == "_add_load" else 2
    )
    with pytest.raises(Stopped):
        first_run.compact(max_small_loads=2)
    assert_rows_equal(second_run.read(), [(n, DAY) for n in range(3)])

    second_run.append(make_df(spark, [(3, DAY)], schema))
    second_run.compact(max_small_loads=1)
    assert_rows_equal(
        spark.read.parquet(str(tmp_path)).drop("load"), [(n, DAY) for n in range(4)]
    )
    assert len(second_run.read().inputFiles()) == 1
    assert len(list(tmp_path.glob("_superseded/*/load=*"))) == (
        3 if method == "_add_load" else 4
    )


def test_partially_merged_day_is_completed_by_a_later_merge(spark, fleet_dir, tmp_path):
    totals = LevelTotals(spark, str(tmp_path), STANDARD)
    lines = load_lines(spark, fleet_dir)
    until_noon = lines.filter("collected_at < TIMESTAMP_NTZ '2025-03-10 12:00:00'")
    totals.merge(until_noon, complete_before=date(2025, 3, 10))
    # Completed days are not reprocessed, so additional lines for them have no effect.
    assert totals.merge(lines.union(until_noon.filter("day(collected_at) < 10")))[
        0
    ] == date(2025, 3, 10)
    assert totals.merge(until_noon) == []
    assert_rows_equal(
        totals.read(), run_reference_sql("upsert_level_totals", fleet_dir)[1]
    )


def test_totals_are_unaffected_by_batch_order_replays_or_failures(
    spark, awkward_dir, awkward_tables, tmp_path, monkeypatch
):
    rows = awkward_tables["log_lines"]
    days = sorted({row.collected_at.date() for row in rows})

    def merge_batches(batch_dates):
        batches = make_table_df(
            spark, [row for row in rows if row.collected_at.date() in batch_dates]
        )
        return LevelTotals(spark, str(tmp_path), STANDARD).merge(batches)

    assert merge_batches(days[2::3]) == days[2::3]
    inject_failure(monkeypatch, Folder, "mark_finished")
    with pytest.raises(Stopped):
        merge_batches(days[1:4])
    assert merge_batches(days[1:4]) == [days[1], days[3]]
    merge_batches(days)
    mtimes_before = snapshot_file_mtimes(tmp_path)
    assert merge_batches(days) == []
    assert snapshot_file_mtimes(tmp_path) == mtimes_before

    totals = LevelTotals(spark, str(tmp_path), STANDARD)
    assert totals.applied_batches() == days
    assert_rows_equal(
        totals.read(), run_reference_sql("upsert_level_totals", awkward_dir)[1]
    )


def test_repairs_are_idempotent_and_independent_of_batching(
    spark, awkward_dir, awkward_tables, tmp_path
):
    raw_log = RawLog(spark, str(tmp_path))
    refetched_rows = awkward_tables["refetched_lines"]
    raw_log.create(load_lines(spark, awkward_dir))
    for batch in (refetched_rows[1::2], refetched_rows[::2], refetched_rows):
        raw_log.merge(make_table_df(spark, batch, "refetched_lines"))
    assert_rows_equal(
        raw_log.read().drop("host", "log_date"),
        run_reference_sql("upsert_refetched_lines", awkward_dir)[1],
    )
    assert raw_log.revision() == 2


def test_repair_reads_and_writes_only_the_affected_date_partition(spark, tmp_path):
    raw_log = RawLog(spark, str(tmp_path))
    next_day = DAY + timedelta(days=1)
    raw_log.create(
        make_table_df(
            spark,
            make_log_file_rows(["cut"])
            + make_log_file_rows(["whole"], file_id=2, log_date=next_day),
        )
    )
    for path in tmp_path.glob(f"lines/*/*/part={next_day}/*.parquet"):
        # Deliberately corrupt the other partition so that reading it would fail.
        path.write_bytes(b"no parquet")
    raw_log.merge(
        make_table_df(
            spark,
            [(1, 0, "alpha", None, NOON + timedelta(hours=1), "cut no more")],
            "refetched_lines",
        )
    )
    assert_rows_equal(
        raw_log.read([DAY]).select("log_date", "line"), [(DAY, "cut no more")]
    )
    assert [path.name for path in tmp_path.glob("lines/*1-*/*/part=*")] == [
        f"part={DAY}"
    ]


def test_interrupted_repair_leaves_the_table_unchanged(spark, tmp_path, monkeypatch):
    raw_log = RawLog(spark, str(tmp_path))
    raw_log.create(make_table_df(spark, make_log_file_rows(["12:00:0"])))
    refetched_rows = [
        (1, offset, "alpha", DAY, NOON + timedelta(hours=1), entry("12:00:00.000"))
        for offset in (0, 44)
    ]
    inject_failure(monkeypatch, Folder, "mark_finished")
    with pytest.raises(Stopped):
        raw_log.merge(make_table_df(spark, refetched_rows, "refetched_lines"))
    assert_rows_equal(raw_log.read().select("line", "outcome"), [("12:00:0", "kept")])
    raw_log.merge(make_table_df(spark, refetched_rows, "refetched_lines"))
    assert_rows_equal(
        raw_log.read().select("byte_offset", "outcome"),
        [(0, "updated"), (44, "inserted")],
    )


@pytest.mark.parametrize("data", ["fleet_dir", "awkward_dir"])
def test_daily_timeline_is_sorted_across_files_in_name_order(
    spark, request, many_tasks, tmp_path, data
):
    data_dir = request.getfixturevalue(data)
    dated_entries = {
        (row.log_date, parsed.tod_ms, row.file_id, row.byte_offset, row.line)
        for row, parsed in reference_entries(data_dir)
        if row.log_date
    }
    index = export_merged_timeline(load_entries(spark, data_dir), str(tmp_path / "out"))
    expected = []
    for day in {row[0] for row in dated_entries}:
        timeline = sorted(row for row in dated_entries if row[0] == day)
        assert sum(
            read_file_lines(tmp_path / "out" / f"log_date={day}", ".txt"), []
        ) == [row[4] for row in timeline]
        expected += [
            (day, seq, row[2], row[3], row[1]) for seq, row in enumerate(timeline, 1)
        ]
    assert_rows_equal(index, expected)
