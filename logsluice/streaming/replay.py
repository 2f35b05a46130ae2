"""Replay of a stored table through a streaming job in collection order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor

from logsluice.functions import clock
from logsluice.settings import DAY_MS, HOUR_MS
from logsluice.sources.filesystem import Folder
from logsluice.streaming.job import StreamJob, read_line_stream


def replay_in_collection_order(
    job: StreamJob,
    lines: DataFrame,
    batch_lines: int = 2_000_000_000,
    batch_days: int = 7,
) -> None:
    """Run ``job`` over ``lines`` in batches of whole collection hours, regardless of file order.

    A batch spans at most ``batch_days`` and ends with the hour that reaches ``batch_lines``. Batches are staged
    once in the job's folder and then moved into its inbox one at a time, so an interrupted replay can resume.
    """
    replay_dir = Folder(job.spark, f"{job.folder}/replay")
    if not replay_dir.exists("waiting"):
        hour = clock.floor_to_window(clock.as_millis("collected_at"), HOUR_MS)
        # The unpartitioned window and the broadcast below only handle one row per calendar hour.
        cumulative_window = Window.orderBy("hour")
        size_bucket = floor(
            (F.sum("count").over(cumulative_window) - col("count")) / batch_lines
        )
        time_bucket = floor(
            (col("hour") - F.min("hour").over(cumulative_window))
            / (batch_days * DAY_MS)
        )
        batches = (
            lines.groupBy(hour.alias("hour"))
            .count()
            .select("hour", (size_bucket + time_bucket).alias("batch"))
        )
        batched_lines = (
            lines.withColumn("hour", hour).join(broadcast(batches), "hour").drop("hour")
        )
        with replay_dir.staging() as staging:
            batched_lines.hint("rebalance", "batch").write.partitionBy("batch").parquet(
                staging / "batches"
            )
            replay_dir.adopt(staging / "batches", "waiting")

    inbox = replay_dir.subfolder("inbox")
    inbox.mark_finished()
    query = job.start(read_line_stream(job.spark, inbox / "*"), every="50 milliseconds")
    try:
        query.processAllAvailable()
        for batch_number in sorted(
            int(name.rpartition("=")[2]) for name in replay_dir.glob("waiting/batch=*")
        ):
            inbox.adopt(replay_dir / f"waiting/batch={batch_number}", str(batch_number))
            query.processAllAvailable()
    finally:
        query.stop()
