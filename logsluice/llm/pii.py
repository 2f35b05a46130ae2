"""Redact PII, and the terms that disclose it, using only built-in Spark functions.

Regex patterns detect the protected *entities*. Redacting them is not enough if, for example, a nearby name reveals
the redacted address. Following Sánchez and Batet ("C-sanitized", 2016), the *disclosure* of an entity by a term is
their pointwise mutual information in the corpus, divided by the entity's information content: 0 if the two are
independent, 1 if every document containing the term also contains the entity.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    arrays_zip,
    bit_xor,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    forall,
    format_string,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    log,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
    zeroifnull,
)

from logsluice.functions.rows import evaluate_once, row_count
from logsluice.llm.tables import (
    LookupTable,
    leaves_only_its_result,
    materialize_join_side,
)
from logsluice.operators.skew import HotKeyDetector
from logsluice.sources.workspace import materialize

TERM = "term"

_TERM_PATTERN = r"[\p{L}\p{M}\p{N}]+"

# Size limits for the broadcast table of common terms. It is only an optimization: other terms are looked up by a join.
_MAX_COMMON_TERMS = 200_000
_MAX_COMMON_TERM_BYTES = 32


class EntityType(NamedTuple):
    """A PII entity type: the leftmost non-overlapping matches of a Java regex ``pattern`` that pass ``is_valid``."""

    name: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(value: Column) -> Column:
    def luhn_value(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = aggregate(
        transform(split(reverse(_extract_digits(value)), ""), luhn_value),
        lit(0),
        operator.add,
    )
    return when(
        length(_extract_digits(value)).between(14, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_phone(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# runtime on very long words and stack overflows on very long numbers.
ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    ),
    EntityType("ip", r"[0-9](?<![0-9]{2})[0-9]*+\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    EntityType("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card),
    EntityType("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone),
)


class RedactionPolicy(NamedTuple):
    """The entity types to redact and the disclosure thresholds for related terms.

    A term and an entity co-occur if a document contains both, at any distance. By default one such document is
    enough, so a name that appears once in the corpus is redacted along with the address in its document, as is any
    equally rare word; raising ``min_documents`` keeps all of them. A term above ``max_disclosure`` is generalised to
    its first ``stem_chars`` characters if that stem is within the threshold, and removed otherwise.
    """

    kinds: Sequence[EntityType] = ENTITY_TYPES
    max_disclosure: float = 0.9
    min_documents: int = 1
    stem_chars: int = 2


@leaves_only_its_result
def sensitive_spans(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return the spans to redact in each ``text``: ``doc_id``, ``kind``, ``start``, ``end`` and ``replacement``.

    Offsets are zero-based code points with an exclusive end. Spans of different kinds may overlap. In addition to
    entity spans, spans of kind ``term`` cover every occurrence of a disclosing term in a text that contains the
    disclosed entity. Null and empty texts have no spans, and duplicate rows do not produce duplicate spans. Empty
    input returns no rows, and extra columns are ignored.
    """
    docs = docs.select("doc_id", "text")
    mentions = materialize(find_mentions(docs, policy))
    entity_spans = mentions.select(
        "doc_id", "kind", "start", "end", upper(format_string("[%s]", "kind"))
    )

    mentions = materialize(_replace_entities_with_doc_set_digests(mentions))
    disclosing_terms = LookupTable(
        find_disclosing_terms(docs, mentions, policy).drop("disclosure"), "entity"
    )
    doc_terms = disclosing_terms.onto(mentions.select("doc_id", "entity").distinct())
    terms_to_redact = materialize(
        doc_terms.groupBy("doc_id", "term").agg(
            bool_and("stem_is_safe").alias("stem_is_safe")
        )
    )
    affected_docs = docs.join(
        materialize_join_side(terms_to_redact.select("doc_id").distinct()), "doc_id"
    )
    affected_docs = _repartition_by_document(affected_docs).withColumn(
        "kind", lit(TERM)
    )
    term_spans = _explode_matches_with_offsets(
        affected_docs,
        regexp_extract_all("text", lit(_TERM_PATTERN), 0),
        split("text", _TERM_PATTERN),
    )
    # Use a union and a window to reuse the doc_id partitioning; a join on both keys would shuffle every word.
    term_spans = term_spans.withColumn("term", _fold_case("value")).unionByName(
        _repartition_by_document(terms_to_redact), allowMissingColumns=True
    )
    stem_is_safe = bool_and("stem_is_safe").over(Window.partitionBy("doc_id", "term"))
    term_spans = term_spans.withColumn("stem_is_safe", stem_is_safe).dropna(
        subset=["value", "stem_is_safe"]
    )
    masked_term = concat(substring("value", 1, policy.stem_chars), lit("*"))
    replacement = (
        when(col("stem_is_safe"), masked_term)
        .otherwise("[REMOVED]")
        .alias("replacement")
    )
    return term_spans.select("doc_id", "kind", "start", "end", replacement).union(
        entity_spans
    )


def find_mentions(
    docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return each valid match with its span, normalized ``entity`` and duplicate row count ``n_rows``."""

    def dispatch_by_kind(build_expr: Callable[[EntityType], Column]) -> Column:
        return coalesce(
            *(when(col("kind") == kind.name, build_expr(kind)) for kind in policy.kinds)
        )

    match_structs = (
        struct(
            lit(kind.name).alias("kind"),
            regexp_extract_all("text", lit(kind.pattern), 0).alias("matches"),
        )
        for kind in policy.kinds
    )
    matched_docs = docs.select("doc_id", "text", inline(array(*match_structs))).filter(
        size("matches") > 0
    )
    gaps = dispatch_by_kind(lambda kind: split("text", kind.pattern))
    spans = _explode_matches_with_offsets(matched_docs, col("matches"), gaps)
    entity = concat_ws(":", "kind", regexp_replace(lower("value"), r"[\x20()-]", ""))
    return (
        spans.filter(dispatch_by_kind(lambda kind: kind.is_valid(col("value"))))
        .withColumn("entity", entity)
        .drop("value")
    )


def find_disclosing_terms(
    docs: DataFrame, mentions: DataFrame, policy: RedactionPolicy = RedactionPolicy()
) -> DataFrame:
    """Return the (``entity``, ``term``) pairs above the ``disclosure`` threshold, and whether each stem is safe.

    Co-occurrence counts include every term in the entity's documents. Terms that appear there only inside entity
    spans are already redacted with those spans, so they are not returned.
    """

    def extract_stem(term: Column) -> Column:
        return substring(term, 1, policy.stem_chars)

    n_docs = docs.count()
    stem = extract_stem(col("term")).alias("stem")
    corpus_terms = docs.select(explode(_distinct_terms("text")).alias("term"))
    vocabulary = materialize(
        corpus_terms.groupBy("term").agg(row_count().alias("n_term"))
    )
    # A stem's most frequent term gives a lower bound on its document frequency, which errs towards removal.
    stem_counts = vocabulary.groupBy(stem).agg(F.max("n_term").alias("n_stem"))

    def count_documents_by(df: DataFrame, *keys: str, count_col: str) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(F.sum("n_rows").alias(count_col))
            .filter(col(count_col) >= policy.min_documents)
        )

    def compute_disclosure(joint_count_col: str, marginal_count_col: str) -> Column:
        probability = least(col(joint_count_col) / col(marginal_count_col), lit(1.0))
        return 1 - try_divide(log(probability), log(col("n_entity") / n_docs))

    doc_entities = mentions.groupBy("doc_id", "entity").agg(
        F.max("n_rows").alias("n_rows")
    )
    doc_entities = LookupTable(
        count_documents_by(doc_entities, "entity", count_col="n_entity"), "entity"
    ).onto(doc_entities)
    # Prune terms that would be safe even if they appeared in all of the entity's documents. A term that is safe for a
    # document's most frequent entity is safe for the rest, unless that entity is in every document and cannot be disclosed.
    could_disclose = compute_disclosure("n_entity", "n_term") > policy.max_disclosure
    entity_docs = (
        doc_entities.filter(col("n_entity") != n_docs)
        .groupBy("doc_id")
        .agg(F.max("n_entity").alias("n_entity"))
    )
    term_arrays = materialize(
        _extract_entity_document_terms(mentions, docs, entity_docs)
    )
    terms = _explode_terms(term_arrays).join(
        broadcast(_find_common_terms(vocabulary)), "term", "left"
    )
    terms = materialize(terms.filter(isnull("n_term") | could_disclose).drop("n_term"))
    terms = (
        HotKeyDetector(terms, "term")
        .join(terms, vocabulary, spread_by="doc_id")
        .filter(could_disclose)
    )
    terms = terms.groupBy("doc_id", "term", "n_term").agg(
        bool_or("is_outside").alias("is_outside")
    )
    pairs = terms.join(doc_entities, "doc_id").filter(could_disclose)
    pair_counts = pairs.groupBy("entity", "n_entity", "term", "n_term").agg(
        F.sum("n_rows").alias("n"), bool_or("is_outside").alias("is_outside")
    )
    pair_counts = pair_counts.filter(
        col("is_outside") & (col("n") >= policy.min_documents)
    )
    scored_pairs = pair_counts.select(
        "*", stem, compute_disclosure("n", "n_term").alias("disclosure")
    )
    disclosing_terms = scored_pairs.filter(col("disclosure") > policy.max_disclosure)

    distinct_stems = evaluate_once(
        stems=array_distinct(transform(concat("inside", "outside"), extract_stem))
    )
    doc_stems = _repartition_by_document(
        term_arrays.select("doc_id", distinct_stems)
    ).select("doc_id", explode("stems").alias("stem"))
    doc_stems = doc_stems.distinct().join(doc_entities, "doc_id")
    entity_stem_counts = count_documents_by(
        doc_stems, "entity", "stem", count_col="n_with_stem"
    )
    is_safe = (length("term") > policy.stem_chars) & (
        compute_disclosure("n_with_stem", "n_stem") <= policy.max_disclosure
    )
    disclosing_terms = disclosing_terms.join(
        entity_stem_counts, ["entity", "stem"], "left"
    ).join(materialize_join_side(stem_counts), "stem")
    return disclosing_terms.select(
        "entity",
        "term",
        "disclosure",
        coalesce(is_safe, lit(False)).alias("stem_is_safe"),
    )


def redact(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Return all ``docs`` with ``spans`` replaced in ``text``. Overlapping spans merge and use the first replacement."""
    span_window = Window.partitionBy("doc_id").orderBy("start", desc("end"), "kind")
    previous_end = zeroifnull(
        F.max("end").over(span_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    edit_struct = when(
        col("start") >= col("resume"), struct("start", "resume", "replacement")
    )
    spans_by_doc = spans.withColumn("resume", previous_end).groupBy("doc_id")
    edits = materialize_join_side(
        spans_by_doc.agg(
            sort_array(collect_list(edit_struct)).alias("edits"),
            F.max("end").alias("end"),
        )
    )

    def apply_edits(characters: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        segments = transform(
            edits.edits,
            lambda edit: concat(slice_text(edit.resume, edit.start), edit.replacement),
        )
        return concat(
            array_join(segments, ""),
            slice_text(edits.end, greatest(size(characters), edits.end)),
        )

    # Slice a character array, because slicing a string by code point rescans it from the start each time.
    redacted_text = transform(array(split("text", "")), apply_edits)[0]
    text = when(edits.edits.isNull(), col("text")).otherwise(redacted_text)
    joined = docs.join(edits, docs.doc_id == edits.doc_id, "left")
    return joined.withColumn("text", text).drop(edits.doc_id, edits.edits, edits.end)


def _replace_entities_with_doc_set_digests(mentions: DataFrame) -> DataFrame:
    """Replace each ``entity`` in ``mentions`` with a 128-bit digest of the set of documents containing it.

    Entities with the same document set are disclosed by the same terms. Giving them one key means each term in a
    list of addresses is paired once rather than once per address.
    """
    digest_parts = (F.hex(bit_xor(xxhash64(lit(seed), "doc_id"))) for seed in range(2))
    digest = concat_ws(":", *digest_parts).alias("name")
    entity_digests = (
        mentions.select("entity", "doc_id").distinct().groupBy("entity").agg(digest)
    )
    return (
        LookupTable(entity_digests, "entity")
        .onto(mentions)
        .drop("entity")
        .withColumnRenamed("name", "entity")
    )


def _extract_entity_document_terms(
    mentions: DataFrame, docs: DataFrame, entity_docs: DataFrame
) -> DataFrame:
    """Return ``entity_docs`` with each text's terms split into those ``outside`` entity spans and those only ``inside``."""
    texts = docs.select("doc_id", "text").join(
        materialize_join_side(entity_docs), "doc_id"
    )
    texts = redact(
        texts.withColumn("whole", col("text")),
        mentions.withColumn("replacement", lit(" ")),
    )
    term_arrays = evaluate_once(
        every=_distinct_terms("whole"), outside=_distinct_terms("text")
    )
    term_columns = {
        "inside": array_except("every", "outside"),
        "outside": array_intersect("every", "outside"),
    }
    return (
        texts.select(*entity_docs.columns, term_arrays)
        .withColumns(term_columns)
        .drop("every")
    )


def _explode_terms(term_arrays: DataFrame) -> DataFrame:
    exploded = term_arrays.select(
        "doc_id", "n_entity", posexplode(array("inside", "outside"))
    )
    return exploded.select(
        "doc_id",
        "n_entity",
        (col("pos") == 1).alias("is_outside"),
        explode("col").alias("term"),
    )


def _find_common_terms(vocabulary: DataFrame) -> DataFrame:
    """Return the short terms above a frequency cutoff that admits at most ``_MAX_COMMON_TERMS`` terms."""
    total = vocabulary.agg(F.sum("n_term")).first()[0] or 0
    is_short = octet_length("term") <= _MAX_COMMON_TERM_BYTES
    return vocabulary.filter((col("n_term") > total // _MAX_COMMON_TERMS) & is_short)


def _repartition_by_document(df: DataFrame) -> DataFrame:
    """Repartition by ``doc_id`` before an explode to avoid shuffling the much larger output.

    The partition count is explicit because AQE would otherwise coalesce partitions based on their pre-explode size.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "doc_id"
    )


def _distinct_terms(text_col: str) -> Column:
    return array_distinct(
        regexp_extract_all(_fold_case(text_col), lit(_TERM_PATTERN), 0)
    )


def _fold_case(text_col: str) -> Column:
    """Lowercase a column and normalize the Greek final sigma, so a word folds the same way in any context."""
    return replace(lower(text_col), lit("ς"), lit("σ"))


def _explode_matches_with_offsets(
    df: DataFrame, matches: Column, gaps: Column
) -> DataFrame:
    """Return one row per match, with offsets from the cumulative length of the matches and the ``gaps`` between them."""
    segments = df.select(
        "doc_id",
        "kind",
        posexplode(arrays_zip(gaps.alias("gap"), matches.alias("value"))),
    )
    segments = segments.select(
        "doc_id", "kind", "pos", "col.value", length("col.gap").alias("skipped")
    )
    segments = (
        segments.repartition("doc_id")
        .groupBy(*segments.columns)
        .agg(row_count().alias("n_rows"))
    )

    match_window = Window.partitionBy("doc_id", "kind").orderBy("pos")
    end = F.sum(col("skipped") + length("value")).over(match_window).cast("int")
    spans = segments.withColumns({"start": end - length("value"), "end": end})
    return spans.filter(isnotnull("value")).select(
        "doc_id", "kind", "start", "end", "value", "n_rows"
    )
