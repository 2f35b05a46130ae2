"""Approximate queries based on sketches and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logsluice.operators import estimates
from logsluice.plans.inputs import load_entries, load_lines
from logsluice.settings import STANDARD
from logsluice.sources.workspace import new_workspace_path


def approx_distinct_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct pattern instance counts per level, daily and overall, from stored daily sketches."""
    sketches = estimates.daily_instance_sketches(load_entries(spark, data_dir))
    path = new_workspace_path(spark, "sketches")
    sketches.write.parquet(path)
    return estimates.approx_distinct_instances(
        spark.read.schema(sketches.schema).parquet(path)
    )


def approx_frequent_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pattern instances that account for at least 0.2% of all occurrences, using bounded memory."""
    return estimates.approx_frequent_instances(load_entries(spark, data_dir))


def approx_payload_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute length quantiles of matching payloads per level."""
    return estimates.payload_length_quantiles(load_entries(spark, data_dir))


def estimate_level_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the level distribution (mode 1) and its standard error from a 10% random sample of lines."""
    return estimates.estimate_level_distribution(load_lines(spark, data_dir), STANDARD)


def sample_lines_per_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take a stratified random sample of 200 messages per level so that rare levels are represented."""
    return estimates.sample_lines_per_level(load_entries(spark, data_dir))
