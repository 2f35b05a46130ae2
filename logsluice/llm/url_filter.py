"""Allow or block URLs using explicit rules, falling back to gradient-boosted trees when no rule matches.

The model uses only lexical features of the URL and statistics of its *suffixes*: the host's last label, its last
two labels, and the file extension. Each suffix is encoded by its corpus frequency and its labelled block rate.
"""

from __future__ import annotations

import re
import string

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    length,
    lit,
    log1p,
    pmod,
    posexplode,
    regexp_extract,
    size,
    split,
    startswith,
    struct,
    substring_index,
    translate,
    when,
    zeroifnull,
)

from logsluice.functions.rows import row_count
from logsluice.llm.tables import LookupTable, bounded_sample
from logsluice.llm.trees import Classifier, entropy
from logsluice.llm.words import with_valid_strings
from logsluice.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_N_FOLDS = 5
_PRIOR_WEIGHT = 10


def filter_urls(
    pages: DataFrame,
    rules: DataFrame,
    labelled: DataFrame,
    min_score: float = 0.5,
    max_examples: int = 50_000,
) -> DataFrame:
    """Return the ``host``, ``path``, matched ``rule``, ``verdict`` and ``score`` for each (``page_id``, ``url``) row.

    ``rules`` has ``host``, ``path`` and ``verdict`` columns. A rule matches URLs on its host or any subdomain whose
    path starts with the rule's path. The longest match wins, and ties go to a block rule. Unmatched URLs are blocked
    if they score at least ``min_score``. The model is trained on at most ``max_examples`` rows of ``labelled``
    (``url``, ``blocked``).

    A URL that is null or lacks ``://`` has an empty host and path and is scored like any other. Rules and labels
    containing nulls are ignored, and duplicate rows get the same verdict. Without labels, only rules block URLs.
    Empty input returns no rows, and extra columns are ignored.
    """
    urls = _with_url_parts(pages.select("page_id", "url"))
    labels = labelled.select(
        "url", col("blocked").cast("boolean").alias("label")
    ).dropna()
    examples = materialize(_with_url_parts(bounded_sample(labels, max_examples)))
    suffix_stats = _compute_suffix_statistics(urls, examples)

    # Train on out-of-fold statistics: label leakage from an example's own host would not generalize to unseen hosts.
    estimator = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.3, seed=0)
    classifier = Classifier(
        estimator,
        _with_features(examples, "url", suffix_stats, left_out=_fold_id()),
        default=0.0,
    )
    scored = classifier.with_score(
        _with_features(urls, "page_id", suffix_stats, left_out=lit(_N_FOLDS))
    )

    with_rules = LookupTable(_match_rules(urls, rules), "host", "path").onto(
        scored, "left", spread_by="page_id"
    )
    verdict = coalesce(
        "verdict", when(col("score") >= min_score, BLOCK).otherwise(ALLOW)
    )
    return with_rules.select(
        "page_id", "host", "path", "rule", verdict.alias("verdict"), "score"
    )


def lexical_features(url: str, host: str, path: str) -> list[float]:
    """Compute lengths, depths, digit and vowel ratios, entropies, and query parameter and punctuation counts."""

    def char_ratio(characters: str, text: str) -> float:
        return sum(map(text.count, characters)) / max(len(text), 1)

    query, host_labels = url.partition("#")[0].partition("?")[2], host.split(".")
    return [
        *(len(part) for part in (url, host, path, query, max(host_labels, key=len))),
        len(host_labels),
        len(re.findall("[^/]+", path)),
        *(char_ratio(string.digits, part) for part in (url, host, path)),
        char_ratio("aeiou", host),
        *(entropy(part) for part in (url, host, path)),
        len(re.findall("[^&;]+", query)),
        *(host.count(char) for char in "-@:"),
        *(path.count(char) for char in "-_%."),
        int("#" in url),
        int(url[:6].lower() == "https:"),
    ]


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _with_url_parts(df: DataFrame) -> DataFrame:
    url = coalesce("url", lit(""))
    host, path = (regexp_extract(url, _HOST_AND_PATH, group) for group in (1, 2))
    return with_valid_strings(df).withColumns(
        {"url": url, "host": _ascii_lower(host), "path": path}
    )


def _extract_suffixes() -> list[Column]:
    extension = regexp_extract("path", r"\.[A-Za-z0-9]{1,8}\z", 0)
    return [
        substring_index("host", ".", -1),
        substring_index("host", ".", -2),
        _ascii_lower(extension),
    ]


def _fold_id() -> Column:
    return pmod(F.hash("host"), lit(_N_FOLDS))


def _compute_suffix_statistics(
    urls: DataFrame, examples: DataFrame
) -> list[LookupTable]:
    """Compute, per ``suffix``, its corpus count ``n_urls`` and the ``excess`` of its block rate over the global rate.

    ``excess`` is an array of target encodings smoothed towards 0: one per held-out fold, then one over all folds.
    Each suffix type gets its own lookup table, so the small extension table is broadcast even if domains cannot be.
    """
    key_columns = ["kind", "suffix"]
    suffix = posexplode(array(*_extract_suffixes())).alias(*key_columns)
    residual = col("label").cast("int") - (
        examples.agg(avg(col("label").cast("int"))).first()[0] or 0.0
    )
    out_of_fold_residuals = [
        when(_fold_id() != fold, residual) for fold in range(_N_FOLDS + 1)
    ]
    excess = array(
        *(
            zeroifnull(F.sum(values)) / (count(values) + _PRIOR_WEIGHT)
            for values in out_of_fold_residuals
        )
    )
    rates = (
        examples.select("host", "label", suffix)
        .groupBy(*key_columns)
        .agg(excess.alias("excess"))
    )
    counts = urls.select(suffix).groupBy(*key_columns).agg(row_count().alias("n_urls"))
    suffix_stats = materialize(counts.join(rates, key_columns, "full"))
    return [
        LookupTable(suffix_stats.filter(col("kind") == kind), "suffix")
        for kind in range(len(_extract_suffixes()))
    ]


def _with_features(
    urls: DataFrame, row_key: str, suffix_stats: list[LookupTable], left_out: Column
) -> DataFrame:
    @arrow_udf("ARRAY<DOUBLE>")
    def lexical_features_udf(url: pa.Array, host: pa.Array, path: pa.Array) -> pa.Array:
        rows = zip(url.to_pylist(), host.to_pylist(), path.to_pylist())
        return pa.array(
            [lexical_features(*row) for row in rows], pa.list_(pa.float64())
        )

    urls = urls.withColumn("features", array().cast("ARRAY<DOUBLE>"))
    suffix_features = array(
        log1p(zeroifnull("n_urls")), zeroifnull(get("excess", left_out))
    )
    for suffix, lookup in zip(_extract_suffixes(), suffix_stats):
        urls = lookup.onto(urls.withColumn("suffix", suffix), "left", spread_by=row_key)
        urls = urls.withColumn("features", concat("features", suffix_features)).drop(
            *lookup.facts.columns
        )
    return urls.withColumn(
        "features", concat(lexical_features_udf("url", "host", "path"), "features")
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the longest matching ``rule`` and its ``verdict`` for each ``host`` and ``path`` that has a match."""
    rules = rules.select(
        _ascii_lower("host").alias("domain"), col("path").alias("prefix"), "verdict"
    )
    rules_by_domain = LookupTable(rules.dropna(), "domain")
    max_depth = (
        rules_by_domain.facts.agg(F.max(size(split("domain", r"\.")))).first()[0] or 1
    )
    domains = array_distinct(
        array(*(substring_index("host", ".", -n) for n in range(1, max_depth + 1)))
    )
    candidates = rules_by_domain.onto(
        urls.withColumn("domain", explode(domains)), spread_by="page_id"
    )
    rule = concat("domain", "prefix").alias("rule")
    longest = F.max(struct(length(rule), "verdict", rule)).alias("longest")
    best_matches = (
        candidates.filter(startswith("path", "prefix"))
        .groupBy("host", "path")
        .agg(longest)
    )
    return best_matches.select("host", "path", "longest.rule", "longest.verdict")
