"""Graph algorithms implemented as iterative joins.

Joins are batched into a single plan so that they reuse one shuffle of the edges. Each batch is then
materialized to shared storage, which truncates lineage and limits recomputation after executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from logsluice.operators.skew import HotKeyDetector, salt, salt_count
from logsluice.sources.workspace import materialize

_JOINS_PER_PLAN = 5


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to an ``other`` node with its ``component``, a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020) extended to multiple hops: every node
    merges into the node with the minimum hash within a few hops. Small components and hubs contract in
    one iteration and long chains shrink severalfold per iteration, so the algorithm converges quickly.
    """
    edges = _symmetrize_with_self_loops(edges)
    mappings = []
    while not edges.isEmpty():
        mappings.append(_find_min_hash_neighbours(edges, seed=len(mappings)))
        # Edges are symmetric, so both endpoint columns have the same hot keys.
        hot_keys = HotKeyDetector(edges, "node")
        edges = edges.withColumn("link", xxhash64("node", "other"))
        # Each pass relabels one endpoint and swaps the columns, so two passes relabel both.
        for _ in range(2):
            relabelled = hot_keys.join(edges, mappings[-1], spread_by="link")
            edges = relabelled.select("other", "component", "link").toDF(
                "node", "other", "link"
            )
        edges = _symmetrize_with_self_loops(edges)

    components = mappings.pop() if mappings else edges.toDF("node", "component")
    for mapping in reversed(mappings):
        resolved = HotKeyDetector(mapping, "component").join(
            mapping, components.toDF("component", "final"), "node", "left"
        )
        components = resolved.select(
            "node", coalesce("final", "component").alias("component")
        )
    return components


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute weighted PageRank over ``source``, ``target`` and ``weight``; return ``node`` and ``score``.

    Every node must be the source of an edge, even if its weight is 0. A node's score is the sum of its
    incoming contributions plus a uniform teleport term. That term is tracked as one virtual node, the
    pool, so a node that distributes its score to all nodes does not need an edge to each.
    """
    spark = edges.sparkSession
    edges = materialize(edges)
    nodes = materialize(
        edges.groupBy(col("source").alias("node")).agg(F.sum("weight").alias("total"))
    )
    uniform_prob = 1 / max(nodes.count(), 1)
    num_salts = salt_count(edges)
    transitions = materialize(
        _build_transitions(edges, nodes, damping, uniform_prob, num_salts)
    )

    salts = expr(f"explode(if(is_pool, sequence(1, {num_salts}), array(0)))")
    incoming_rank = F.sum(col("amount") * col("share")).alias("amount")
    ranks = spark.range(1, numPartitions=1).select(
        lit(""), lit(True), lit(uniform_prob)
    )
    for iteration in range(1, iterations + 1):
        salted_ranks = ranks.toDF("node", "is_pool", "amount").withColumn("copy", salts)
        ranks = (
            salted_ranks.join(transitions, ["node", "copy"])
            .groupBy("target", "to_pool")
            .agg(incoming_rank)
        )
        if iteration % _JOINS_PER_PLAN == 0 or iteration == iterations:
            ranks = materialize(ranks)

    ranks = ranks.toDF("node", "is_pool", "amount")
    teleport_score = sum(row.amount for row in ranks.filter("is_pool").collect())
    scores = nodes.join(ranks.filter(~col("is_pool")), "node", "left")
    return scores.select("node", (zeroifnull("amount") + teleport_score).alias("score"))


def _build_transitions(
    edges: DataFrame,
    nodes: DataFrame,
    damping: float,
    uniform_prob: float,
    num_salts: int,
) -> DataFrame:
    """Return the ``share`` of its rank that each node, or the pool, sends to each ``target`` or ``to_pool``.

    The pool represents an equal rank at every node, so its transitions are the sum of all nodes'
    transitions. They are salted on ``copy``, starting at 1; real nodes always use salt 0.
    """
    total_weight = col("total")
    weighted_edges = (
        edges.filter(col("weight") > 0)
        .withColumnRenamed("source", "node")
        .join(nodes, "node")
    )
    edge_transitions = weighted_edges.select(
        "node", "target", lit(False), damping * col("weight") / total_weight
    )
    teleport_prob = when(total_weight > 0, 1 - damping).otherwise(1.0)
    to_pool = nodes.select("node", lit(""), lit(True), teleport_prob * uniform_prob)
    from_nodes = edge_transitions.union(to_pool).toDF(
        "node", "target", "to_pool", "share"
    )
    from_pool = from_nodes.groupBy("target", "to_pool").agg(
        F.sum("share").alias("share")
    )
    from_pool = from_pool.withColumns(
        {"node": lit(""), "copy": salt(num_salts, "target") + 1}
    )
    return from_nodes.withColumn("copy", lit(0)).unionByName(from_pool)


def _symmetrize_with_self_loops(edges: DataFrame) -> DataFrame:
    """Return each edge between distinct nodes in both directions, plus a self-loop for each endpoint."""
    endpoints = array("node", "other")
    exploded = edges.filter(col("node") != col("other")).select(
        endpoints.alias("ends"), explode(endpoints).alias("node")
    )
    return materialize(
        exploded.select("node", explode("ends").alias("other")).distinct()
    )


def _find_min_hash_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to a ``component``: the node with the minimum hash within a few hops."""
    min_hashes = edges.withColumn(
        "least", struct(xxhash64(lit(seed), "node"), col("node").alias("name"))
    )
    # Salt the edges to mitigate skew from high-degree nodes. Edges are symmetric, so a node's
    # salts can be derived from its incoming edges.
    num_salts = salt_count(edges)
    salted_edges = edges.withColumn("salt", salt(num_salts, "other"))
    agg_exprs = [
        F.min("least").alias("least"),
        collect_set(salt(num_salts, "node")).alias("salts"),
    ]
    for hop in range(_JOINS_PER_PLAN):
        if hop:
            min_hashes = min_hashes.withColumn("salt", explode("salts")).join(
                salted_edges, ["node", "salt"]
            )
        min_hashes = min_hashes.groupBy(col("other").alias("node")).agg(*agg_exprs)
    return materialize(min_hashes.select("node", col("least.name").alias("component")))
