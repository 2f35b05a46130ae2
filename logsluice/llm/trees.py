"""Shared utilities for the filters that train tree ensembles."""

from __future__ import annotations

import logging
import math
from collections import Counter

from pyspark.ml.classification import ProbabilisticClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, xxhash64

from logsluice.sources.workspace import materialize

logger = logging.getLogger(__name__)


class Classifier:
    """A Spark ML classifier, fitted on a size-limited DataFrame of ``features`` (an array) and a boolean ``label``.

    If the examples contain a single class, every score equals that label; with no examples it is ``default``.
    """

    def __init__(
        self, estimator: ProbabilisticClassifier, examples: DataFrame, default: float
    ) -> None:
        # Random sampling in tree training depends on row order, so the order must be the same on any cluster.
        examples = examples.select("features", col("label").cast("double")).repartition(
            1
        )
        examples = materialize(
            examples.sortWithinPartitions(xxhash64("features"), "label")
        )
        self._rate = examples.agg(coalesce(avg("label"), lit(default))).first()[0]
        self.model = None
        if 0 < self._rate < 1:
            # Copy to drop the training summary, which references the session and cannot always be serialized to tasks.
            self.model = estimator.fit(
                examples.withColumn("features", array_to_vector("features"))
            ).copy()
        else:
            logger.warning(
                "the examples do not have both labels; every score will be %s",
                self._rate,
            )

    def with_score(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``score``, the probability of the positive class."""
        if self.model is None:
            return df.withColumn("score", lit(float(self._rate))).drop("features")
        scored = self.model.transform(
            df.withColumn("features", array_to_vector("features"))
        )
        return scored.select(
            *df.drop("features").columns,
            vector_to_array("probability")[1].alias("score"),
        )


def entropy(text: str) -> float:
    """Return the Shannon entropy in bits per character, or 0 for an empty string."""
    return sum(
        count / len(text) * math.log2(len(text) / count)
        for count in Counter(text).values()
    )
