"""Predict a message's log level from its text."""

from __future__ import annotations

import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    array_remove,
    col,
    collect_set,
    contains,
    lit,
    regexp_replace,
    split,
)

from logsluice.functions import tokens
from logsluice.functions.rows import row_count
from logsluice.operators.blocks import deduplicate_lines
from logsluice.settings import LEVELS
from logsluice.sources.tables import POSITION_COLUMNS
from logsluice.sources.workspace import materialize

logger = logging.getLogger(__name__)

# Matches tokens containing non-letter characters. Numbers, ids and markers do not help predict the level.
_NON_WORDS = r"(?: ++\p{L}*+[^ ]++)++"
_NUM_FEATURES = 2**15
_FALLBACK_LEVEL = "INFO"


def fit_level_classifier(entries: DataFrame) -> PipelineModel:
    """Fit naive Bayes on the deduplicated entries that have a message and a known log level.

    Entries with the same level and normalized message are aggregated into one weighted example, which reduces
    billions of log rows to thousands of training rows. With no examples, the model always predicts INFO.
    """
    labelled = _with_normalized_message(
        entries.filter(col("level").isin(*LEVELS))
    ).select(*POSITION_COLUMNS, "level", "wording")
    examples = materialize(
        deduplicate_lines(labelled)
        .groupBy("level", "wording")
        .agg(row_count().alias("weight"))
    )
    observed_levels = sorted(examples.agg(collect_set("level")).first()[0])
    if not observed_levels:
        logger.warning(
            "there are no messages to learn from; the model always answers %s",
            _FALLBACK_LEVEL,
        )
        fallback_sql = f"SELECT *, '{_FALLBACK_LEVEL}' AS predicted_level FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=fallback_sql)])
    stages = [
        HashingTF(
            inputCol="words",
            outputCol="features",
            numFeatures=_NUM_FEATURES,
            binary=True,
        ),
        NaiveBayes(weightCol="weight", rawPredictionCol="", probabilityCol=""),
        IndexToString(
            inputCol="prediction", outputCol="predicted_level", labels=observed_levels
        ),
    ]
    label = array_position(lit(observed_levels), col("level")) - 1
    return Pipeline(stages=stages).fit(_with_words(examples).withColumn("label", label))


def predict_levels(entries: DataFrame, model: PipelineModel) -> DataFrame:
    """Return the entries that have a message with ``predicted_level`` added, regardless of their logged level."""
    return model.transform(_with_words(_with_normalized_message(entries))).select(
        *entries.columns, "predicted_level"
    )


def _with_normalized_message(entries: DataFrame) -> DataFrame:
    with_message = entries.filter(contains("line", lit(tokens.MESSAGE_SEPARATOR)))
    return with_message.withColumn(
        "wording", regexp_replace(tokens.message(), _NON_WORDS, "")
    )


def _with_words(df: DataFrame) -> DataFrame:
    return df.withColumn("words", array_remove(split("wording", " "), ""))
