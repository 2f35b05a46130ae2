"""Detect incidents in time windows of a host's log, using tickets as training labels."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count_if,
    exp,
    log1p,
    zeroifnull,
)

from logsluice.functions import patterns
from logsluice.functions.rows import row_count
from logsluice.operators.incidents import with_ticket_flag
from logsluice.operators.trends import aggregate_by_host_window
from logsluice.settings import DEFAULT_PATTERN, MINUTE_MS
from logsluice.sources.filesystem import Folder
from logsluice.sources.workspace import materialize

logger = logging.getLogger(__name__)

WINDOW_MINUTES = 5

_MODEL_FILE = "model.json"
_LOOKBACK_MS = 15 * MINUTE_MS
_COUNTS = ("lines", "warnings", "errors", "error_hits")
_FEATURES = [f"{period}_{name}" for period in ("now", "before") for name in _COUNTS]


def window_features(entries: DataFrame, pattern: str = DEFAULT_PATTERN) -> DataFrame:
    """Compute log-scaled counts per ``host`` and ``window_ms``, for the window and the preceding 15 minutes.

    The features use no data from after the window's end, so they can be computed as logs arrive.
    """
    windows = aggregate_by_host_window(
        entries,
        WINDOW_MINUTES,
        row_count().alias("lines"),
        count_if(col("level") == "WARN").alias("warnings"),
        count_if(col("level") == "ERROR").alias("errors"),
        count_if(patterns.is_error_hit(pattern)).alias("error_hits"),
    )
    lookback = (
        Window.partitionBy("host").orderBy("window_ms").rangeBetween(-_LOOKBACK_MS, -1)
    )
    return windows.select(
        "host",
        "window_ms",
        *(log1p(name).alias(f"now_{name}") for name in _COUNTS),
        *(
            log1p(zeroifnull(F.sum(name).over(lookback))).alias(f"before_{name}")
            for name in _COUNTS
        ),
    )


def label_windows(windows: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``in_incident``: whether the window overlaps a ticket for the same host."""
    return materialize(with_ticket_flag(windows, incidents, WINDOW_MINUTES))


@dataclass(frozen=True)
class IncidentDetector:
    """A logistic regression over the columns of ``window_features``."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, examples: DataFrame) -> IncidentDetector:
        """Learn from labelled windows. Unless both kinds occur, the model just ranks by ERROR count."""
        label = col("in_incident").cast("double").alias("label")
        if len(examples.agg(collect_set(label)).first()[0]) < 2:
            logger.warning(
                "the examples are all inside or all outside incidents; the model just ranks by ERROR count"
            )
            return cls(0.0, {"now_errors": 1.0})
        vectors = examples.select(
            label, array_to_vector(array(*_FEATURES)).alias("features")
        )
        model = LogisticRegression(regParam=0.05, maxIter=30, tol=1e-4).fit(vectors)
        return cls(
            model.intercept, dict(zip(_FEATURES, map(float, model.coefficients)))
        )

    def score(self, windows: DataFrame) -> DataFrame:
        """Add ``score``, from 0 to 1; higher means the window is more likely to be part of an incident."""
        margin = sum(
            (col(name) * weight for name, weight in self.weights.items()),
            self.intercept,
        )
        return windows.withColumn("score", 1 / (1 + exp(-margin)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a directory; fails if the directory already contains a model."""
        Folder(spark, path).write_text(_MODEL_FILE, json.dumps(asdict(self), indent=2))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> IncidentDetector:
        return cls(**json.loads(Folder(spark, path).read_text(_MODEL_FILE)))
