"""Connected components of document graphs, which consist mostly of stars around a hub node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, min_by, xxhash64

from logsluice.llm.tables import LookupTable
from logsluice.sources.workspace import materialize


def find_min_component_ids(edges_df: DataFrame) -> DataFrame:
    """Return each node of a two-column edge list as ``doc_id``, with its component's minimum id as ``component_id``.

    Each iteration contracts every node into the one with the smallest hash among itself and its neighbours, then
    drops self-loops. A star of any size is contracted in two iterations and a chain shrinks geometrically.
    To avoid skew, a hub's edges are only pre-aggregated or used in lookup joins, so no task has to hold them all.
    """
    edges_df = edges_df.toDF("doc_id", "other_id").withColumn(
        "link", xxhash64("doc_id", "other_id")
    )
    mappings = []
    while not edges_df.isEmpty():
        endpoints = array("doc_id", "other_id")
        neighbours_df = edges_df.select(
            endpoints.alias("ends"), explode(endpoints).alias("doc_id")
        ).withColumn("to", explode("ends"))
        mappings.append(
            LookupTable(
                neighbours_df.groupBy("doc_id").agg(
                    min_by("to", xxhash64("to")).alias("merged")
                ),
                "doc_id",
            )
        )
        # Each pass relabels one endpoint and swaps the columns, so two passes relabel both.
        for _ in range(2):
            edges_df = (
                mappings[-1]
                .onto(edges_df, spread_by="link")
                .select("other_id", "merged", "link")
                .toDF(*edges_df.columns)
            )
        edges_df = materialize(edges_df.filter(col("doc_id") != col("other_id")))
    if not mappings:
        return edges_df.drop("link").toDF("doc_id", "component_id")

    members_df = mappings.pop().facts
    for mapping in reversed(mappings):
        resolved_df = LookupTable(members_df.toDF("merged", "final"), "merged").onto(
            mapping.facts, "left"
        )
        members_df = resolved_df.select(
            "doc_id", coalesce("final", "merged").alias("merged")
        )
    members_df = materialize(members_df)
    min_id_lookup = LookupTable(
        members_df.groupBy("merged").agg(F.min("doc_id").alias("component_id")),
        "merged",
    )
    return min_id_lookup.onto(members_df).drop("merged")
