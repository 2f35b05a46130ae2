"""Trace faults across hosts using the pattern instances in their errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    get,
    struct,
)

from logsluice.functions import patterns
from logsluice.operators.filters import filter_error_hits, filter_level
from logsluice.operators.graphs import connected_components, page_rank
from logsluice.operators.matches import explode_matches
from logsluice.operators.parsing import with_event_time_for_known_hosts
from logsluice.operators.skew import with_group_aggregates
from logsluice.settings import DEFAULT_PATTERN
from logsluice.sources.workspace import materialize


def error_instance_families(
    entries: DataFrame, pattern: str = DEFAULT_PATTERN
) -> DataFrame:
    """Group instances into connected components by their co-occurrence in ERROR payloads.

    Each ``family`` is labelled with its smallest instance and reported with its size and host count.
    Linking every instance in a payload to the first one connects them without generating all pairs.
    """
    payload_instances = materialize(
        filter_error_hits(entries, pattern)
        .select("host", patterns.extract_matches(pattern).alias("held"))
        .distinct()
    )
    host_instances = payload_instances.select(
        "host", explode("held").alias("node")
    ).distinct()
    edges = payload_instances.withColumn("other", get("held", 0)).select(
        explode("held").alias("node"), "other"
    )
    members = host_instances.join(
        materialize(connected_components(edges)), "node", "left"
    )
    members = members.withColumn("component", coalesce("component", "node"))

    families = with_group_aggregates(
        members,
        "component",
        ["node", "host"],
        F.min("node").alias("family"),
        count_distinct("node").alias("family_size"),
        count_distinct("host").alias("n_hosts"),
    )
    return families.select(
        col("node").alias("instance"), "family", "family_size", "n_hosts"
    ).distinct()


def error_origin_rank(
    entries: DataFrame, pattern: str = DEFAULT_PATTERN, iterations: int = 20
) -> DataFrame:
    """Score hosts as likely sources of propagating errors.

    An instance's origin is the host that logged it first in an ERROR. Every other host that logs it
    gets an edge to the origin, and ``score`` is the PageRank over those edges.
    """
    first_occurrences = materialize(
        explode_matches(
            with_event_time_for_known_hosts(filter_level(entries, "ERROR")), pattern
        )
        .groupBy("instance", "host")
        .agg(F.min("ts_ms").alias("first_ms"))
    )
    origin = F.min(struct("first_ms", "host"))["host"].alias("target")
    edges = (
        with_group_aggregates(first_occurrences, "instance", ["host"], origin)
        .groupBy(col("host").alias("source"), "target")
        .agg(count_if(col("host") != col("target")).alias("weight"))
    )
    return page_rank(edges, iterations).withColumnRenamed("node", "host")
