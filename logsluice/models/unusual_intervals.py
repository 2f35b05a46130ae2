"""Score each host's time windows by their deviation from the fleet-wide distribution of log levels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from logsluice.operators.levels import count_each_level
from logsluice.operators.trends import aggregate_by_host_window, window_start
from logsluice.settings import LEVELS
from logsluice.sources.workspace import materialize

_FEATURES = [f"log1p(n_{level.lower()})" for level in LEVELS]


def score_unusual_intervals(
    entries: DataFrame, window_minutes: int = 5, ridge: float = 0.001
) -> DataFrame:
    """Return the squared Mahalanobis distance of each host window's log-scaled level counts from the overall mean.

    A single aggregation computes the mean and covariance. ``ridge`` is added to the diagonal so that a level
    with zero variance does not make the matrix singular.
    """
    windows = materialize(
        aggregate_by_host_window(entries, window_minutes, *count_each_level())
    )
    means, second_moments = windows.selectExpr(
        f"array({', '.join(f'zeroifnull(avg({a}))' for a in _FEATURES)})",
        f"array({', '.join(f'zeroifnull(avg({a} * {b}))' for a in _FEATURES for b in _FEATURES)})",
    ).first()
    n_features = len(_FEATURES)
    covariance = (
        np.reshape(second_moments, (n_features, n_features))
        - np.outer(means, means)
        + ridge * np.eye(n_features)
    )

    # The distance is a sum of squares after whitening, so rounding cannot make it negative.
    whitening_matrix = np.linalg.inv(np.linalg.cholesky(covariance)).tolist()
    centred = [f"({feature} - {mean!r}D)" for feature, mean in zip(_FEATURES, means)]
    whitened = (
        " + ".join(f"{weight!r}D * {value}" for weight, value in zip(row, centred))
        for row in whitening_matrix
    )
    score = expr(" + ".join(f"pow({component}, 2)" for component in whitened))
    return windows.select("host", window_start(), score.alias("score"))
