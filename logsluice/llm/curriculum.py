"""Mix data sources using weights that change over the course of training.

A source's *schedule* is its weight at evenly spaced knots from the start of training (0) to the end (1),
linearly interpolated between them. Its integral determines the source's share of the tokens. The cumulative
integral gives the token demand up to each point in training, and inverting it gives each document's
position in the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    array_size,
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    element_at,
    exists,
    explode,
    format_string,
    get,
    greatest,
    least,
    lit,
    pmod,
    raise_error,
    regexp_count,
    regexp_substr,
    sequence,
    size,
    sort_array,
    sqrt,
    when,
    xxhash64,
    zeroifnull,
)

from logsluice.functions.rows import row_count
from logsluice.llm.tables import LookupTable
from logsluice.operators.ordering import add_row_numbers, checkpoint_row_order
from logsluice.settings import SettingError
from logsluice.sources.workspace import materialize

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


def token_count(text: Column | str) -> Column:
    """Count the tokens delimited by ASCII whitespace; return 0 for null."""
    return zeroifnull(regexp_count(text, lit(f"[^{_WHITESPACE_CHARS}]+"))).cast("long")


def assign_schedules_round_robin(
    docs_df: DataFrame, schedules: list[list[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the distinct ``source`` values, in code point order with null last."""
    sources_df = add_row_numbers(
        checkpoint_row_order(
            docs_df.select("source").distinct().orderBy(asc_nulls_last("source"))
        ),
        "turn",
    )
    schedule_array = array(
        *(lit([float(weight) for weight in schedule]) for schedule in schedules)
    )
    schedule_index = ((col("turn") - 1) % len(schedules)).cast("int")
    return sources_df.select(
        "source", get(schedule_array, schedule_index).alias("schedule")
    )


class Curriculum:
    """Builds a training order for documents from per-source weight schedules.

    ``docs_df`` needs ``doc_id``, ``source`` and ``text``; ``schedules_df`` needs ``source`` and ``schedule``.
    Other columns are ignored.

    The mix has ``volume`` times as many tokens as the corpus. Each source is capped at ``max_epochs`` epochs, and
    any shortfall is redistributed to the others by weight. A source with a missing or all-zero schedule is not
    sampled, and null is treated as a regular source. Null and blank texts are never sampled. Duplicate rows with
    the same ``doc_id`` count once, and an empty table gives an empty mix. The mix is deterministic for a given
    ``seed`` regardless of input partitioning, and ties in position are broken by ``doc_id``.
    """

    def __init__(
        self,
        docs_df: DataFrame,
        schedules_df: DataFrame,
        volume: float = 1.0,
        max_epochs: int = 1,
        seed: int = 0,
    ) -> None:
        if volume < 0 or max_epochs < 1:
            raise SettingError("volume must not be negative and max_epochs at least 1")
        self._texts = docs_df.select("doc_id", "text")
        self._seed = seed
        sizes_df = materialize(
            docs_df.select(
                "doc_id", "source", token_count("text").alias("size")
            ).distinct()
        )
        self._sized = _join_on_source(
            sizes_df, _compute_token_targets(sizes_df, schedules_df, volume, max_epochs)
        )

    def draws(self) -> DataFrame:
        """Return one row per sampled document and ``epoch``, with ``n_tokens`` and a ``position`` from 0 to 1.

        Each source is reshuffled every epoch. The sample that reaches the source's token target is
        truncated to fit; all others are used in full.
        """
        epochs = sequence(
            lit(0), ceil(col("target") / col("source_size")).cast("int") - 1
        )
        samples_df = self._sized.filter(
            (col("size") > 0) & (col("target") > 0)
        ).withColumn("epoch", explode(epochs))
        random_key = xxhash64("doc_id", "epoch", lit(self._seed))
        # Sum an epoch of n documents in about sqrt(n) slices of sqrt(n) each, so no task processes a whole source.
        samples_df = samples_df.withColumn(
            "slice", pmod(random_key, ceil(sqrt("n_docs")))
        )

        slices_df = samples_df.groupBy("source", "epoch", "slice").agg(
            F.sum("size").alias("size")
        )
        slice_offset = _preceding_size_sum(
            Window.partitionBy("source", "epoch").orderBy("slice")
        )
        slices_df = slices_df.withColumn("offset", slice_offset).drop("size")
        offset_in_slice = _preceding_size_sum(
            Window.partitionBy("source", "epoch", "slice").orderBy(random_key, "doc_id")
        )
        token_offset = (
            col("epoch") * col("source_size") + col("offset") + offset_in_slice
        )
        samples_df = _join_on_source(
            samples_df, slices_df, "epoch", "slice"
        ).withColumn("before", token_offset)

        n_tokens = least("size", F.round("target").cast("long") - col("before"))
        midpoint = (col("before") + n_tokens / 2) / F.round("target")
        position = _invert_cumulative_demand(
            midpoint, col("schedule"), col("demand")
        ).alias("position")
        samples_df = samples_df.filter(n_tokens > 0)
        return samples_df.select(
            "doc_id", "source", "epoch", "size", n_tokens.alias("n_tokens"), position
        )

    def usage(self) -> DataFrame:
        """Return each document's ``size``, source size and ``target``, sampled tokens (``taken``) and ``positions``."""
        sampled_tokens = F.sum("n_tokens").alias("taken")
        usage_df = (
            self.draws()
            .groupBy("doc_id")
            .agg(
                sampled_tokens, sort_array(collect_list("position")).alias("positions")
            )
        )
        return self._sized.join(usage_df, "doc_id", "left").select(
            "doc_id",
            "size",
            "source_size",
            "target",
            zeroifnull("taken").alias("taken"),
            coalesce("positions", array()).alias("positions"),
        )

    def training_order(self) -> DataFrame:
        """Return the samples with their ``text``, globally sorted by position so output files are in training order."""
        samples_df = self._texts.join(
            materialize(self.draws()), "doc_id"
        ).dropDuplicates(["doc_id", "epoch"])
        prefix_regex = format_string(
            f"^(?:[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]++){{%d}}+", "n_tokens"
        )
        text = when(
            col("n_tokens") < col("size"), regexp_substr("text", prefix_regex)
        ).otherwise(col("text"))
        output_df = samples_df.select(
            "doc_id", text.alias("text"), "source", "epoch", "n_tokens", "position"
        )
        return output_df.orderBy("position", "doc_id", "epoch")


def _compute_token_targets(
    sizes_df: DataFrame, schedules_df: DataFrame, volume: float, max_epochs: int
) -> DataFrame:
    """Return each source's ``schedule``, its cumulative integral ``demand``, and the ``target`` token count."""
    weights = col("schedule")
    has_invalid_weight = exists(
        weights,
        lambda weight: weight.isNull() | (weight < 0) | (weight >= float("inf")),
    )
    schedule = (
        when(has_invalid_weight, raise_error("a weight must be finite and 0 or more"))
        .when(array_size(weights) > 1, weights)
        .otherwise(array_repeat(zeroifnull(get(weights, 0)), 2))
    )
    demand = aggregate(
        sequence(lit(1), size(weights) - 1),
        array(lit(0.0)),
        lambda acc, i: array_append(
            acc, get(acc, i - 1) + (get(weights, i - 1) + get(weights, i)) / 2
        ),
    )
    schedules_df = schedules_df.groupBy("source").agg(
        F.max(weights.cast("ARRAY<DOUBLE>")).alias("schedule")
    )
    sources_df = sizes_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), row_count().alias("n_docs")
    )
    sources_df = _join_on_source(
        sources_df, schedules_df, spread_by="source"
    ).withColumn("schedule", schedule)
    sources_df = materialize(sources_df.withColumn("demand", demand))

    # Water-filling: the tokens per unit of weight increase as more sources are exhausted.
    weight = element_at("demand", -1) / (size(weights) - 1)
    capacity = max_epochs * col("source_size")
    rate = 0.0
    while True:
        is_exhausted = capacity <= rate * weight
        total_tokens, exhausted_tokens, remaining_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_exhausted, capacity).otherwise(0)),
            F.sum(when(~is_exhausted, weight)),
        ).first()
        if (
            not remaining_weight
            or (
                next_rate := (volume * total_tokens - exhausted_tokens)
                / remaining_weight
            )
            <= rate
        ):
            return sources_df.withColumn(
                "target", least(capacity.cast("double"), rate * weight)
            )
        rate = next_rate


def _invert_cumulative_demand(
    fraction: Column, schedule: Column, demand: Column
) -> Column:
    """Return the position at which ``fraction`` of a source's tokens is consumed. Demand is quadratic between knots."""
    target_area = fraction * element_at(demand, -1)
    knot = size(F.filter(demand, lambda area: area < target_area)) - 1
    remaining_area = target_area - get(demand, knot)
    start_weight = get(schedule, knot)
    end_weight = sqrt(
        greatest(
            start_weight * start_weight
            + 2 * (get(schedule, knot + 1) - start_weight) * remaining_area,
            lit(0.0),
        )
    )
    return (knot + 2 * remaining_area / (start_weight + end_weight)) / (
        size(schedule) - 1
    )


def _preceding_size_sum(window: WindowSpec) -> Column:
    return F.sum("size").over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
        "size"
    )


def _join_on_source(
    df: DataFrame, lookup_df: DataFrame, *extra_keys: str, spread_by: str = "doc_id"
) -> DataFrame:
    """Left join on ``source`` and ``extra_keys``, using null-safe equality for ``source``."""
    join_key = array("source")
    lookup = LookupTable(
        lookup_df.withColumn("source", join_key).withColumnRenamed(
            "source", "source_key"
        ),
        "source_key",
        *extra_keys,
    )
    return lookup.onto(df.withColumn("source_key", join_key), "left", spread_by).drop(
        "source_key"
    )
