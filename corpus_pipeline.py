"""Training corpus pipeline: toxicity filtering, line and near-duplicate removal, decontamination and source mixing.

Each stage takes the Spark session, the previous stage's output and the data directory.
When run as a script, it takes a data directory and a new output directory.
"""

from __future__ import annotations

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, size, when

from logsluice.llm.decontamination import drop_contaminated, find_leaks
from logsluice.llm.line_dedup import remove_line_runs, repeated_runs
from logsluice.llm.near_dedup import drop_near_duplicates
from logsluice.llm.queries import (
    TOXICITY_THRESHOLD,
    build_standard_curriculum,
    load_training_labels,
)
from logsluice.llm.tables import load_corpus_table, materialize_join_side
from logsluice.llm.toxicity import score_toxicity
from logsluice.session import build_session
from logsluice.sources.workspace import materialize

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score as toxic and contain at least one cue. Null and empty texts are kept."""
    scored = score_toxicity(docs, load_training_labels(spark, sf_dir))
    toxic_ids = scored.filter(
        (col("score") >= TOXICITY_THRESHOLD) & (size("cues") > 0)
    ).select("doc_id")
    return docs.select(*COLUMNS).join(
        materialize_join_side(toxic_ids), "doc_id", "left_anti"
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of repeated line runs and update ``n_chars``. Drop only documents this makes blank."""
    deduped = remove_line_runs(
        docs.select(*COLUMNS, octet_length("text").alias("before")), repeated_runs(docs)
    )
    is_unchanged = octet_length("text").eqNullSafe(col("before"))
    n_chars = when(is_unchanged, col("n_chars")).otherwise(length("text"))
    return (
        deduped.filter(is_unchanged | col("text").rlike(r"\S"))
        .withColumn("n_chars", n_chars)
        .select(*COLUMNS)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster. Null and blank texts are unclustered and kept."""
    return drop_near_duplicates(docs.select(*COLUMNS))


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(
        docs.select(*COLUMNS),
        find_leaks(docs, load_corpus_table(spark, sf_dir, "benchmark")),
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents in training order, one row per occurrence. Null and blank texts are excluded."""
    return build_standard_curriculum(docs).training_order()


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. The result is sorted, so its files are in training order.

    Intermediate results are materialized as Parquet in the shared directory and read back by the next stage.
    Columns outside the documents schema are dropped, regardless of name. Duplicate rows of a document are
    kept or dropped together and count once in the mix. Empty input produces an empty result.
    """
    docs = load_corpus_table(spark, sf_dir, "documents")
    *filter_stages, (_, mix_stage) = STAGES
    for _, stage in filter_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return mix_stage(spark, docs, sf_dir)


if __name__ == "__main__":
    parser = ArgumentParser(description="Clean a corpus and put it in training order.")
    parser.add_argument(
        "data_dir", help="the folder that holds documents, labels and benchmark"
    )
    parser.add_argument("output", help="a new folder for the Parquet files")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
