"""Mine message templates without hand-written rules for recognizing variables.

A word is considered fixed if it is frequent and is not regularly substituted by other words in
otherwise identical messages. The frequency check removes ids and markers. The substitution check removes
low-cardinality variables, such as small numbers and store names, which are just as frequent as fixed
words. The model is a table of fixed words; any message, including an unseen one, gets its template
by masking all other words. Neither check depends on total log volume, so rare templates keep their words.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    array_remove,
    bit_or,
    bool_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_set,
    desc,
    explode,
    expr,
    isnull,
    left,
    length,
    lit,
    map_entries,
    map_from_entries,
    map_zip_with,
    md5,
    posexplode,
    regexp_replace,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from logsluice.functions import tokens
from logsluice.functions.rows import row_count
from logsluice.operators.blocks import deduplicate_lines
from logsluice.operators.skew import HotKeyDetector, salt, skew_aware_left_join
from logsluice.operators.templates import WILDCARD
from logsluice.sources.tables import POSITION_COLUMNS
from logsluice.sources.workspace import materialize

_WILDCARD_RUN = r"(?<![^ ])<\*>(?: <\*>(?![^ ]))++"
_MAX_COMMON_WORDS = 1_000
_BLOOM_FILTER_BITS = 1 << 24


@dataclass(frozen=True)
class TemplateModel:
    """A fitted model: each fixed ``word`` and each resulting ``template``, with its message ``count``."""

    fixed_words: DataFrame
    templates: DataFrame


def tokenize_messages(entries: DataFrame) -> DataFrame:
    """Return the position and message ``words`` of each deduplicated entry; a missing message has no words."""
    deduplicated = deduplicate_lines(
        entries.select(
            *POSITION_COLUMNS, coalesce(tokens.message(), lit("")).alias("message")
        )
    )
    return materialize(deduplicated).select(
        *POSITION_COLUMNS, array_remove(split("message", " "), "").alias("words")
    )


def fit_template_model(
    messages: DataFrame, min_count: int = 3, min_variants: int = 3
) -> TemplateModel:
    """Learn the fixed words from the output of ``tokenize_messages``.

    Args:
        min_count: Minimum number of messages that a fixed word must appear in.
        min_variants: Minimum number of distinct words in a slot for it to count as variable.
    """
    word_counts = (
        messages.select(explode(array_distinct("words")).alias("word"))
        .groupBy("word")
        .count()
    )
    fixed_words = materialize(
        word_counts.filter((col("count") >= min_count) & (col("word") != WILDCARD))
    )

    # Iterate to convergence: masking one variable makes more messages match, which can expose another.
    tokenized = messages.withColumn("n", lit(1))
    key = [*POSITION_COLUMNS, "n"]
    while True:
        templates = materialize(
            _mask_variable_words(tokenized, key, fixed_words)
            .groupBy("template")
            .agg(F.sum("n").alias("count"))
        )
        template_hash = unhex(md5("template"))
        tokenized = templates.select(
            template_hash, "count", split("template", " ")
        ).toDF("shape", "n", "words")
        variable_words = materialize(
            _find_interchangeable_words(tokenized, min_variants)
        )
        if variable_words.isEmpty():
            return TemplateModel(fixed_words, templates)
        fixed_words = materialize(fixed_words.join(variable_words, "word", "left_anti"))
        key = ["shape", "n"]


def assign_templates(messages: DataFrame, model: TemplateModel) -> DataFrame:
    """Return each message's position, its ``template`` and a ``template_id`` that is stable across runs.

    A trailing ``<*>`` may match zero words, so a message gets the same template with or without an optional suffix.
    """
    template_col = col("template")
    suffix = f" {WILDCARD}"
    without_suffix = when(
        template_col.endswith(suffix),
        left(template_col, length(template_col) - len(suffix)),
    )
    variants = model.templates.withColumn(
        "spelling", explode(array_compact(array(template_col, without_suffix)))
    )
    template_lookup = (
        variants.groupBy("spelling")
        .agg(F.max(template_col), F.sum("count"))
        .toDF("template", "longest", "count")
    )
    masked = _mask_variable_words(messages, POSITION_COLUMNS, model.fixed_words)
    matched = skew_aware_left_join(
        masked, materialize(template_lookup), "template", "count", POSITION_COLUMNS
    )
    template = coalesce("longest", "template")
    return matched.select(
        *POSITION_COLUMNS,
        xxhash64(template).alias("template_id"),
        template.alias("template"),
    )


def _mask_variable_words(
    messages: DataFrame, key: Sequence[str], fixed_words: DataFrame
) -> DataFrame:
    """Return each ``key`` with a ``template`` that replaces every run of non-fixed ``words`` with one ``<*>``.

    A few common fixed words make up most of a log. To reduce shuffle size, all other words are masked first.
    The rare fixed words are then looked up separately and restored at their original positions.
    """
    is_common = _is_common_sql(fixed_words)
    # Struct equality is null-safe for fields, and the hash distinguishes different messages with the same key.
    join_keys = ["text_hash", "key"]
    keyed_messages = messages.select(F.hash("words"), struct(*key), "words").toDF(
        *join_keys, "words"
    )

    exploded_words = keyed_messages.select(
        *join_keys, posexplode("words").alias("place", "word")
    )
    rare_words = _filter_fixed_words(
        exploded_words.filter(~expr(is_common)), fixed_words
    )
    rare_words = rare_words.groupBy(*join_keys).agg(
        map_from_entries(collect_set(struct("place", "word"))).alias("rare")
    )

    masked_text = array_join(
        expr(f"transform(words, word -> IF({is_common}, word, '{WILDCARD}'))"), " "
    )
    masked_messages = keyed_messages.select(*join_keys, masked_text.alias("outline"))
    words_by_index = map_from_entries(
        transform(split("outline", " "), lambda word, index: struct(index, word))
    )
    restored_words = map_zip_with(
        "rare",
        words_by_index,
        lambda _, rare_word, masked_word: coalesce(rare_word, masked_word),
    )
    restored_text = array_join(sort_array(map_entries(restored_words))["value"], " ")
    text = when(isnull("rare"), col("outline")).otherwise(restored_text)
    template = regexp_replace(text, _WILDCARD_RUN, WILDCARD).alias("template")
    return masked_messages.join(rare_words, join_keys, "left").select("key.*", template)


def _is_common_sql(fixed_words: DataFrame) -> str:
    """Build a SQL predicate that checks whether ``word`` is the wildcard or one of the most frequent fixed words.

    The limit on common words does not affect the templates. A SQL string sends the list to Spark in one call,
    and hex literals avoid escaping.
    """
    common_words = (
        fixed_words.orderBy(desc("count"), "word")
        .select(F.hex("word"))
        .take(_MAX_COMMON_WORDS)
    )
    literals = [
        f"'{WILDCARD}'",
        *(f"CAST(X'{hex_word}' AS STRING)" for (hex_word,) in common_words),
    ]
    return f"word IN ({', '.join(literals)})"


def _filter_fixed_words(df: DataFrame, fixed_words: DataFrame) -> DataFrame:
    """Keep the rows whose ``word`` is fixed.

    A bounded-size Bloom filter, with one bit set per fixed word, drops most ids before the
    exact join shuffles them.
    """
    bit_index = salt(_BLOOM_FILTER_BITS, "word")
    cell_index = shiftright(bit_index, 6)
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index % 64)
    bloom_filter = fixed_words.groupBy(cell_index.alias("cell")).agg(
        bit_or(bit_mask).alias("bits")
    )
    candidates = df.join(
        broadcast(bloom_filter),
        (cell_index == col("cell")) & (bit_mask.bitwiseAND(col("bits")) != 0),
    )
    return candidates.join(fixed_words, "word").select(*df.columns)


def _find_interchangeable_words(templates: DataFrame, min_variants: int) -> DataFrame:
    """Return the words that are a minority value of a variable slot in over a third of their occurrences.

    A slot is a word position, identified by the hash of the rest of its message. That hash is computed by
    XORing the word out of the full message hash, so the cost is linear in message length.
    """
    word, n = col("word"), col("n")
    word_hashes = transform("words", lambda token, index: xxhash64(index, token))
    message_hash = aggregate(
        word_hashes, lit(0).cast("long"), lambda acc, x: acc.bitwiseXOR(x)
    )
    with_context = templates.filter(
        size(array_remove("words", WILDCARD)) > 1
    ).withColumn("whole", message_hash)
    slot_values = with_context.select(
        "whole", n, posexplode("words").alias("place", "word")
    )
    slot_values = slot_values.select(
        xxhash64("place", col("whole").bitwiseXOR(xxhash64("place", word))), word, n
    )
    slot_values = slot_values.toDF("place", "word", "n")

    # Most slots have a single value, which cannot be a minority, so only multi-valued slots are joined back.
    is_variable_slot = (row_count() > 1) & (
        (row_count() >= min_variants) | bool_or(word == WILDCARD)
    )
    slots = slot_values.groupBy("place").agg(
        is_variable_slot.alias("is_open"), F.sum(n).alias("uses")
    )
    variable_slots = materialize(slots.filter("is_open").drop("is_open"))
    candidates = slot_values.filter(word != WILDCARD)
    return (
        HotKeyDetector(candidates, "place")
        .join(candidates, variable_slots, "word", "left")
        .groupBy(word)
        .agg((F.sum(when(n * 2 <= col("uses"), n)) * 3 > F.sum(n)).alias("is_variable"))
        .filter("is_variable")
    )
