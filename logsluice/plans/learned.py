"""Machine learning queries. Predictive models are trained only on data before a cut-off date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from logsluice.models import (
    forecast,
    host_clusters,
    incident_detector,
    level_classifier,
    template_miner,
    unusual_intervals,
)
from logsluice.operators.blocks import deduplicate_lines
from logsluice.operators.trends import window_start
from logsluice.plans.inputs import load_entries
from logsluice.settings import LEVELS
from logsluice.sources.tables import POSITION_COLUMNS, load_table
from logsluice.sources.workspace import new_workspace_path


def predict_level_from_message(
    spark: SparkSession, data_dir: str, cut_off: date = date(2025, 3, 14)
) -> DataFrame:
    """Train and save a classifier, then return each message's actual and predicted level from ``cut_off`` onward."""
    entries = load_entries(spark, data_dir, LEVELS)
    is_train = col("log_date") < cut_off
    model = level_classifier.fit_level_classifier(entries.filter(is_train))
    model.save(new_workspace_path(spark, "level-classifier"))
    test_entries = deduplicate_lines(
        entries.filter(~is_train).select(*POSITION_COLUMNS, "level", "line")
    )
    return level_classifier.predict_levels(test_entries, model).drop("line")


def predict_incident_intervals(
    spark: SparkSession, data_dir: str, cut_off: date = date(2025, 3, 13)
) -> DataFrame:
    """Train and save an incident detector, then score each host's five-minute windows from ``cut_off`` onward."""
    features = incident_detector.window_features(load_entries(spark, data_dir))
    windows = incident_detector.label_windows(
        features, load_table(spark, data_dir, "incidents")
    )
    windows = windows.select("*", window_start())
    is_train = col("window_start").cast("date") < cut_off
    model = incident_detector.IncidentDetector.fit(windows.filter(is_train))
    model.save(spark, new_workspace_path(spark, "incident-detector"))
    return model.score(windows.filter(~is_train)).select(
        "host", "window_start", "in_incident", "score"
    )


def forecast_hourly_levels(
    spark: SparkSession, data_dir: str, cut_off: date = date(2025, 3, 15)
) -> DataFrame:
    """Return forecast and actual fleet-wide hourly message counts per level for two days from ``cut_off``."""
    return forecast.forecast_hourly_levels(load_entries(spark, data_dir), cut_off)


def cluster_hosts_by_level_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hosts into four clusters by log level distribution."""
    return host_clusters.cluster_hosts_by_level_mix(load_entries(spark, data_dir))


def score_unusual_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each host's five-minute windows by distance from the fleet's typical level distribution."""
    return unusual_intervals.score_unusual_intervals(load_entries(spark, data_dir))


def learn_message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a template to each entry, inferring the variable tokens from the logs."""
    messages = template_miner.tokenize_messages(load_entries(spark, data_dir))
    return template_miner.assign_templates(
        messages, template_miner.fit_template_model(messages)
    )
