"""Near-duplicate detection using SetSketch LSH for candidate pairs, a likelihood filter and exact Jaccard verification.

No step enumerates all pairs in a bucket:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Each bucket member is compared only with the bucket's hub, its most central member. This clusters a
   group of near-duplicates in time linear in its size.
3. If members of a bucket remain in different components, for example because they only quote the same passage,
   an exact prefix filter finds every pair that could still merge two components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    broadcast,
    coalesce,
    col,
    dense_rank,
    desc,
    explode,
    lead,
    least,
    lit,
    nullif,
    struct,
)

from logsluice.functions.rows import row_count
from logsluice.llm.components import find_min_component_ids
from logsluice.llm.setsketch import (
    JointLikelihood,
    compute_band_keys,
    build_shingle_sets,
    compute_sketches,
)
from logsluice.llm.tables import (
    LookupTable,
    leaves_only_its_result,
    materialize_join_side,
)
from logsluice.llm.words import to_list_array, map_rows, map_texts
from logsluice.operators.skew import HotKeyDetector
from logsluice.sources.workspace import materialize

# Drop a pair before exact verification if its sketches are e^18 times more likely below the threshold than at it.
_LOG_LIKELIHOOD_THRESHOLD = 18.0

# These only select the strategy used to count a shingle; they do not affect the count.
_MAX_COMMON_SHINGLES = 200_000
_BATCH_FREQUENCY_THRESHOLD = 3


@dataclass(frozen=True)
class SimilaritySettings:
    """Texts match if their sets of ``shingle_words``-token shingles have a Jaccard similarity of at least ``min_percent``.

    With the default bands, a pair at exactly 80% similarity shares no bucket with a probability of one in twenty
    million. A lower threshold needs more or smaller bands for the same false negative rate.
    """

    shingle_words: int = 5
    min_percent: int = 80
    n_bands: int = 32
    band_size: int = 4

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.n_bands, self.band_size) < 1
            or not 0 < self.min_percent <= 100
        ):
            raise ValueError(
                f"sizes must be at least 1 and min_percent from 1 to 100: {self}"
            )

    def holds(self, n_shared, size, other_size):
        """Check whether sets sharing ``n_shared`` shingles meet the threshold. Accepts scalars, arrays or columns."""
        return 100 * n_shared >= self.min_percent * (size + other_size - n_shared)


@leaves_only_its_result
def near_duplicate_groups(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    A null or blank text has no shingles and matches nothing. Duplicate rows for the same ``doc_id``
    produce one row.
    """
    docs = docs.select("doc_id", "text")
    sketches = materialize(_compute_sketches(docs, similarity))
    nonempty_sketches = sketches.filter(col("size") > 0)
    representative_aggs = [
        F.min("doc_id").alias("doc_id"),
        any_value("buckets").alias("buckets"),
    ]
    representatives = materialize(
        nonempty_sketches.groupBy("digest").agg(*representative_aggs)
    )

    hub_pairs = _pair_with_bucket_hubs(representatives)
    hub_edges = _verify_candidate_pairs(
        hub_pairs.select("doc_id", "other_id"), docs, nonempty_sketches, similarity
    )
    prefix_edges = _verify_candidate_pairs(
        _generate_prefix_filter_pairs(
            docs, _find_unresolved_docs(hub_pairs, hub_edges), similarity
        ),
        docs,
        nonempty_sketches,
        similarity,
    )

    components = find_min_component_ids(hub_edges.union(prefix_edges))
    component_by_digest = LookupTable(
        _with_component(representatives, components).select("digest", "component_id"),
        "digest",
    )
    clustered_docs = component_by_digest.onto(nonempty_sketches).select(
        "doc_id", "size", "component_id"
    )
    empty_docs = sketches.filter(col("size") == 0).select("doc_id", "size", "doc_id")
    return (
        clustered_docs.union(empty_docs)
        .withColumnRenamed("size", "n_shingles")
        .distinct()
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep the rows of ``docs`` with the smallest ``doc_id`` in each near-duplicate group, preserving all columns."""
    duplicates = near_duplicate_groups(docs, similarity).filter(
        col("doc_id") != col("component_id")
    )
    return docs.join(
        materialize_join_side(duplicates.select("doc_id")), "doc_id", "left_anti"
    )


def _compute_sketches(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
        registers = compute_sketches(
            shingle_sets, similarity.n_bands * similarity.band_size
        )
        buckets = compute_band_keys(registers, similarity.band_size)
        return {
            "doc_id": batch["doc_id"],
            "size": shingle_sets.sizes(),
            "digest": [
                xxhash.xxh3_128_digest(hashes.tobytes())
                for hashes in np.split(shingle_sets.hashes, shingle_sets.bounds[1:-1])
            ],
            "registers": [row.tobytes() for row in registers],
            "buckets": to_list_array(
                np.arange(len(batch) + 1) * similarity.n_bands, buckets.ravel()
            ),
        }

    return map_texts(
        docs,
        sketch_batch,
        "doc_id BIGINT, size BIGINT, digest BINARY, registers BINARY, buckets ARRAY<BIGINT>",
    )


def _pair_with_bucket_hubs(sketches: DataFrame) -> DataFrame:
    """Pair each non-hub ``doc_id`` in a shared ``bucket`` with the hub (``other_id``) and its centrality (``company``).

    The hub is the member with the highest centrality, defined as the total size of its shared buckets. In a group
    of edited copies, this is the text closest to the original, which most of the copies match.
    """
    members = sketches.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = LookupTable(
        members.groupBy("bucket").count().filter(col("count") > 1), "bucket"
    )
    centrality = F.sum("count").over(Window.partitionBy("doc_id")).alias("company")
    members = materialize(
        shared_buckets.onto(members).select("bucket", "doc_id", centrality)
    )
    hub = F.max(struct("company", col("doc_id").alias("other_id"))).alias("hub")
    hubs = LookupTable(
        members.groupBy("bucket").agg(hub).select("bucket", "hub.*"), "bucket"
    )
    return hubs.onto(members.drop("company")).filter(col("doc_id") != col("other_id"))


def _verify_candidate_pairs(
    pairs: DataFrame,
    docs: DataFrame,
    sketches: DataFrame,
    similarity: SimilaritySettings,
) -> DataFrame:
    """Return the pairs of ``doc_id`` and ``other_id`` that meet the similarity threshold.

    Sketches are fetched only for paired documents, and texts only for pairs that pass the likelihood filter.
    """
    pairs = materialize(pairs.distinct())
    hot_keys = HotKeyDetector(pairs, "other_id")

    def join_both_sides(pairs_df: DataFrame, doc_data: DataFrame) -> DataFrame:
        paired_ids = materialize_join_side(
            pairs_df.select(
                explode(array("doc_id", "other_id")).alias("doc_id")
            ).distinct()
        )
        doc_data = doc_data.join(paired_ids, "doc_id", "left_semi")
        other_data = doc_data.toDF(
            "other_id", *(f"other_{name}" for name in doc_data.columns[1:])
        )
        return hot_keys.join(
            pairs_df.join(doc_data, "doc_id"), other_data, spread_by="doc_id"
        )

    def filter_by_likelihood(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [batch[name].to_numpy() for name in ("size", "other_size")]
            buffers = [
                b"".join(batch[name].to_pylist())
                for name in ("registers", "other_registers")
            ]
            registers = [
                np.frombuffer(buffer, np.uint16).reshape(len(batch), -1)
                for buffer in buffers
            ]
            log_likelihood_ratio = JointLikelihood(*registers, *sizes).evidence_against(
                similarity.min_percent / 100
            )
            is_likely = similarity.holds(np.minimum(*sizes), *sizes) & (
                log_likelihood_ratio < _LOG_LIKELIHOOD_THRESHOLD
            )
            yield batch.select(["doc_id", "other_id"]).filter(pa.array(is_likely))

    def verify_batch(batch: pa.RecordBatch) -> list[tuple]:
        @lru_cache(maxsize=4)
        def get_shingles(text: str) -> set[tuple[bytes, ...]]:
            words = text.encode().lower().split()
            return set(
                zip(*(words[offset:] for offset in range(similarity.shingle_words)))
            ) or {tuple(words)}

        def is_near_duplicate(pair: dict) -> bool:
            shingles = get_shingles(pair["text"] or "")
            other_shingles = get_shingles(pair["other_text"] or "")
            return similarity.holds(
                len(shingles & other_shingles), len(shingles), len(other_shingles)
            )

        return [
            (pair["doc_id"], pair["other_id"])
            for pair in batch.to_pylist()
            if is_near_duplicate(pair)
        ]

    schema = "doc_id BIGINT, other_id BIGINT"
    pairs_with_sketches = join_both_sides(
        pairs, sketches.select("doc_id", "size", "registers")
    )
    likely_pairs = materialize(
        pairs_with_sketches.mapInArrow(filter_by_likelihood, schema)
    )
    return materialize(
        map_texts(join_both_sides(likely_pairs, docs), verify_batch, schema)
    )


def _with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    return df.join(components, "doc_id", "left").withColumn(
        "component_id", coalesce("component_id", "doc_id")
    )


def _find_unresolved_docs(hub_pairs: DataFrame, hub_edges: DataFrame) -> DataFrame:
    """Find documents that share a bucket with a member of another component but have not been compared with it.

    At this stage ``component_id`` is provisional: it is the most central hub that the document matches.
    """
    matches_by_doc = hub_pairs.join(
        hub_edges, ["doc_id", "other_id"], "left_semi"
    ).groupBy("doc_id")
    components = matches_by_doc.agg(
        F.max(struct("company", "other_id"))["other_id"].alias("component_id")
    )
    members = materialize(
        _with_component(hub_pairs.select("bucket", "doc_id"), components)
    )
    spans_components = (F.min("component_id") != F.max("component_id")).alias(
        "is_divided"
    )
    unresolved_buckets = LookupTable(
        members.groupBy("bucket")
        .agg(spans_components)
        .filter("is_divided")
        .select("bucket"),
        "bucket",
    )
    return unresolved_buckets.onto(members).select("doc_id", "component_id").distinct()


def _generate_prefix_filter_pairs(
    docs: DataFrame, members: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Generate candidate pairs of ``members`` from different components, with no false negatives.

    Shingles are ranked by descending frequency. If the rarest shingle that two texts share has rank (``place``) p
    in either text, their overlap is at most p. This prunes nearly all pairs that have only a passage in common.
    """

    def extract_shingles(batch: pa.RecordBatch) -> dict:
        shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
        shingles = to_list_array(
            shingle_sets.bounds, shingle_sets.hashes.view(np.int64)
        )
        return {
            "doc_id": batch["doc_id"],
            "component_id": batch["component_id"],
            "shingles": shingles,
        }

    schema = "doc_id BIGINT, component_id BIGINT, shingles ARRAY<BIGINT>"
    shingle_sets = materialize(
        map_texts(
            docs.join(materialize_join_side(members), "doc_id"),
            extract_shingles,
            schema,
        )
    )
    shingles = _find_shared_shingles(shingle_sets)

    frequency_window = Window.partitionBy("doc_id").orderBy(desc("n"), "shingle")
    ranked_shingles = shingles.select(
        *shingles.drop("n").columns,
        dense_rank().over(frequency_window).cast("long").alias("place"),
        nullif(lead("shingle").over(frequency_window), col("shingle")).alias("rarer"),
    )
    rank, size, other_rank, other_size = map(
        col, ("place", "size", "other_place", "other_size")
    )
    probe_prefixes = materialize(
        ranked_shingles.filter(similarity.holds(rank, size, rank))
    )
    index_prefixes = probe_prefixes.filter(similarity.holds(rank, size, size))
    index_prefixes = index_prefixes.toDF(
        "other_id",
        "other_component",
        "other_size",
        "shingle",
        "other_place",
        "other_rarer",
    )

    # Join to components before expanding to their members, to avoid generating pairs within a large component.
    join_keys = ["shingle", "other_component", "other_size"]
    component_index = LookupTable(
        index_prefixes.groupBy(*join_keys).agg(
            F.max("other_place").alias("other_place")
        ),
        "shingle",
    )
    could_match = (other_size <= size) & similarity.holds(
        least(rank, other_rank), size, other_size
    )
    component_candidates = component_index.onto(probe_prefixes).filter(
        could_match & (col("component_id") != col("other_component"))
    )
    shares_rarer_shingle = coalesce(col("rarer") == col("other_rarer"), lit(False))
    pairs = (
        component_candidates.drop("other_place")
        .join(index_prefixes, join_keys)
        .filter(could_match & ~shares_rarer_shingle)
    )
    return pairs.select("doc_id", "other_id")


def _find_shared_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Return each set's shingles that also occur in another component, with set ``size`` and document frequency ``n``.

    Rare shingles are counted with a window function, which takes a single shuffle. Common shingles would skew
    those partitions, so their counts are aggregated separately and looked up without shuffling their rows.
    """
    size = F.size("shingles").cast("long").alias("size")
    shingles = shingle_sets.select(
        "doc_id", "component_id", size, explode("shingles").alias("shingle")
    )
    common_keys = broadcast(_find_common_shingles(shingle_sets))
    common, rare = (
        shingles.join(common_keys, "shingle", how) for how in ("left_semi", "left_anti")
    )
    agg_exprs = {
        "n": row_count(),
        "least": F.min("component_id"),
        "greatest": F.max("component_id"),
    }

    def filter_shared(df: DataFrame) -> DataFrame:
        return df.filter(col("least") != col("greatest")).drop("least", "greatest")

    counts = common.groupBy("shingle").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    rare = rare.withColumns(
        {
            name: expr.over(Window.partitionBy("shingle"))
            for name, expr in agg_exprs.items()
        }
    )
    return (
        LookupTable(filter_shared(counts), "shingle")
        .onto(common)
        .unionByName(filter_shared(rare))
        .select(*shingles.columns, "n")
    )


def _find_common_shingles(shingle_sets: DataFrame) -> DataFrame:
    """Return at most ``_MAX_COMMON_SHINGLES`` high-frequency shingles.

    Any other shingle occurs at most a few times per batch, plus ``1 / _MAX_COMMON_SHINGLES`` of all occurrences.
    """

    def count_frequent_shingles(batch: pa.RecordBatch) -> dict:
        shingles, counts = np.unique(
            batch["shingles"].flatten().to_numpy(), return_counts=True
        )
        is_frequent = counts > _BATCH_FREQUENCY_THRESHOLD
        return {"shingle": shingles[is_frequent], "n": counts[is_frequent]}

    shingle_counts = map_rows(
        shingle_sets.select("shingles"),
        count_frequent_shingles,
        "shingle BIGINT, n BIGINT",
    )
    shingle_counts = materialize(
        shingle_counts.groupBy("shingle").agg(F.sum("n").alias("n"))
    )
    total = shingle_counts.agg(F.sum("n")).first()[0] or 0
    return shingle_counts.filter(col("n") > total // _MAX_COMMON_SHINGLES).select(
        "shingle"
    )
