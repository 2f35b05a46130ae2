"""Queries that run the corpus operators with production settings on the full tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    crc32,
    length,
    lit,
    sha2,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from logsluice.functions.rows import row_count
from logsluice.llm import pii
from logsluice.llm.curriculum import Curriculum, assign_schedules_round_robin
from logsluice.llm.decontamination import find_leaks
from logsluice.llm.line_dedup import remove_line_runs, repeated_runs
from logsluice.llm.maxscore import quantize, top_k
from logsluice.llm.near_dedup import SimilaritySettings, near_duplicate_groups
from logsluice.llm.tables import load_corpus_table, materialize_join_side
from logsluice.llm.toxicity import score_toxicity

TOXICITY_THRESHOLD = 0.3

# Decaying, late ramp-up and constant schedules, with mean weights of 3, 1 and 2.
SOURCE_SCHEDULES = [[4, 3, 2], [0.5, 0.5, 2.5], [2]]

# Reference implementation of ``nearest_embeddings`` in DuckDB SQL. Not designed to scale.
NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
  SELECT vec_id, [CAST(floor(256 * CAST(x AS DOUBLE)) AS BIGINT) FOR x IN embedding] AS weights
  FROM embeddings
  WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
),
scores AS (
  SELECT queries.vec_id AS query_id, vectors.vec_id,
         coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(queries.weights, vectors.weights)]), 0) AS score
  FROM vectors AS queries JOIN vectors ON queries.vec_id <> vectors.vec_id
  WHERE queries.vec_id % 50 = 0
)
SELECT query_id, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INT) AS rank,
       vec_id, CAST(score AS BIGINT) AS score
FROM scores
QUALIFY rank <= 5
"""


def build_standard_curriculum(docs: DataFrame) -> Curriculum:
    """Build a curriculum of 1.5 times the corpus size, with at most two epochs per source."""
    return Curriculum(
        docs,
        assign_schedules_round_robin(docs, SOURCE_SCHEDULES),
        volume=1.5,
        max_epochs=2,
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the 25% holdout set used to evaluate toxicity scores."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the holdout set."""
    return load_corpus_table(spark, data_dir, "labels").filter(~is_held_out())


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document, returning the remaining text and the removed runs."""
    docs = load_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", length("text").alias("before")
    )
    runs = repeated_runs(docs)
    sorted_runs = sort_array(
        collect_list(struct("first_line", "last_line", "source_doc_id"))
    ).alias("runs")
    deduplicated = remove_line_runs(docs, runs).join(
        materialize_join_side(runs.groupBy("doc_id").agg(sorted_runs)), "doc_id", "left"
    )
    return deduplicated.select(
        "doc_id",
        "text",
        zeroifnull(col("before") - length("text"))
        .cast("long")
        .alias("n_chars_removed"),
        coalesce("runs", array()).alias("removed_runs"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five neighbours of every 50th embedding by inner product, after quantizing to steps of 1/256."""
    vectors = quantize(
        load_corpus_table(spark, data_dir, "embeddings"),
        "vec_id",
        "embedding",
        scale=256,
    )
    return top_k(
        vectors.filter(col("id") % 50 == 0), vectors, k=5, skip_own_id=True
    ).withColumnRenamed("id", "vec_id")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using four-word shingles, and flag the document to keep in each group."""
    groups = near_duplicate_groups(
        load_corpus_table(spark, data_dir, "documents"),
        SimilaritySettings(shingle_words=4),
    )
    return groups.withColumn("kept", col("doc_id") == col("component_id"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, with the matching benchmark items and their edit distances."""
    docs = load_corpus_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, load_corpus_table(spark, data_dir, "benchmark"))
    items = sort_array(
        collect_list(struct("item_id", "edits", "n_terms", "end_term"))
    ).alias("items")
    leaks_by_doc = leaks.groupBy("doc_id").agg(row_count().alias("n_items"), items)
    return (
        docs.select("doc_id")
        .join(leaks_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            col("n_items").isNotNull().alias("contaminated"),
            zeroifnull("n_items").alias("n_items"),
            coalesce("items", array()).alias("items"),
        )
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII counts by entity type, sensitive spans and redacted text."""
    docs = load_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    spans = pii.sensitive_spans(docs)
    kinds = [kind.name for kind in pii.ENTITY_TYPES]
    kind_order = array_position(lit([*kinds, pii.TERM]), col("kind"))
    entry = struct(
        "start",
        kind_order.alias("turn"),
        concat_ws(":", "kind", "start", "end").alias("label"),
    )

    def concat_sorted_labels(entries: Column) -> Column:
        return array_join(sort_array(collect_list(entries))["label"], ",")

    summary = spans.groupBy("doc_id").agg(
        *(count_if(col("kind") == kind).alias(kind) for kind in kinds),
        concat_sorted_labels(when(col("kind") != pii.TERM, entry)).alias("base"),
        concat_sorted_labels(entry).alias("spans"),
    )
    return (
        pii.redact(docs, spans)
        .join(materialize_join_side(summary), "doc_id", "left")
        .select(
            "doc_id",
            *(zeroifnull(kind).alias(f"n_{kind}") for kind in kinds),
            sha2(coalesce("base", lit("")), 256).alias("base_sha256"),
            coalesce("spans", lit("")).alias("spans"),
            col("text").alias("sanitised_text"),
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and supporting evidence, learned from the training labels only."""
    scored = score_toxicity(
        load_corpus_table(spark, data_dir, "documents"),
        load_training_labels(spark, data_dir),
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        predicted,
        "cues",
        "neighbours",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words the standard curriculum uses from each document, and at what point in training."""
    return build_standard_curriculum(
        load_corpus_table(spark, data_dir, "documents")
    ).usage()
