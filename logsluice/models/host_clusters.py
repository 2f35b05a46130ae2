"""Cluster hosts by their log level distribution."""

from __future__ import annotations

from math import dist

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count_if,
    expr,
    isnotnull,
    lit,
    struct,
)

from logsluice.functions.rows import row_count
from logsluice.settings import LEVELS
from logsluice.sources.workspace import materialize

Centre = tuple[float, ...]

_SHARE_COLUMNS = [f"{level.lower()}_share" for level in LEVELS]


def compute_level_mix(entries: DataFrame) -> DataFrame:
    """Compute each log level's share of a host's entries, counting only entries with a known level."""
    valid_entries = entries.filter(isnotnull("host") & col("level").isin(*LEVELS))
    shares = (count_if(col("level") == level) / row_count() for level in LEVELS)
    return valid_entries.groupBy("host").agg(
        *(share.alias(name) for share, name in zip(shares, _SHARE_COLUMNS))
    )


def cluster_hosts_by_level_mix(
    entries: DataFrame, num_clusters: int = 4, tolerance: float = 0.004, seed: int = 0
) -> DataFrame:
    """Return each host's level mix and its k-means ``cluster``.

    No cluster is empty if there are enough distinct mixes, and no host is closer to another cluster's mean than
    to its own by more than twice ``tolerance``. With at most ``num_clusters`` distinct mixes, each is its own cluster.
    """
    level_mix = materialize(compute_level_mix(entries))
    centres = sorted(
        map(tuple, level_mix.select(*_SHARE_COLUMNS).distinct().take(num_clusters + 1))
    )
    if len(centres) > num_clusters:
        vectors = level_mix.select(
            array_to_vector(array(*_SHARE_COLUMNS)).alias("features")
        )
        model = KMeans(k=num_clusters, tol=tolerance, maxIter=100, seed=seed).fit(
            vectors
        )
        fitted_centres = sorted(
            tuple(map(float, centre)) for centre in model.clusterCenters()
        )
        centres = refine_centres(level_mix, fitted_centres, num_clusters, tolerance)
    return level_mix.withColumn(
        "cluster", _nearest_centre(centres)["cluster"] if centres else lit(0)
    )


def refine_centres(
    level_mix: DataFrame, centres: list[Centre], num_clusters: int, tolerance: float
) -> list[Centre]:
    """Iterate k-means until no avoidable empty cluster remains and each centre is near its cluster's mean.

    MLlib guarantees neither, though the first iteration usually confirms both. An empty cluster is reseeded at
    the host farthest from its centre. Every iteration lowers the sum of squared distances, so the loop terminates.
    """
    while True:
        clusters = (
            level_mix.withColumn("nearest", _nearest_centre(centres))
            .groupBy("nearest.cluster")
            .agg(
                array(*map(avg, _SHARE_COLUMNS)).alias("mean"),
                F.max(struct("nearest.distance", *_SHARE_COLUMNS)).alias("farthest"),
            )
            .collect()
        )
        max_distance, *farthest_point = max(cluster.farthest for cluster in clusters)
        means = [tuple(cluster.mean) for cluster in sorted(clusters)]
        if any(
            dist(cluster.mean, centres[cluster.cluster]) > tolerance
            for cluster in clusters
        ):
            centres = means
        elif len(clusters) < num_clusters and max_distance > 0:
            centres = [
                *(centres[cluster.cluster] for cluster in sorted(clusters)),
                tuple(farthest_point),
            ]
        else:
            return centres


def _nearest_centre(centres: list[Centre]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centre and that centre's index, ``cluster``."""

    def build_candidate(cluster_id: int, centre: Centre) -> Column:
        distance_sql = " + ".join(
            f"pow({name} - {value!r}D, 2)"
            for name, value in zip(_SHARE_COLUMNS, centre)
        )
        return struct(
            expr(distance_sql).alias("distance"), lit(cluster_id).alias("cluster")
        )

    return array_min(
        array(
            *(
                build_candidate(cluster_id, centre)
                for cluster_id, centre in enumerate(centres)
            )
        )
    )
