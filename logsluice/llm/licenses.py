"""Resolve each file's license from its own notice, falling back to the license file in the nearest enclosing folder.

Passages are matched to templates by TF-IDF cosine similarity, with the IDF computed from the scanned files.
A *passage* can appear anywhere in a file. It is a line or sentence in which at least half the terms occur in
templates other than the full texts, or a contiguous block of those, such as a header comment. The entire text
of a license file also counts as a passage.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lit,
    log,
    max_by,
    md5,
    min_by,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    zeroifnull,
)

from logsluice.llm.arrays import lengths_to_group_ids, concat_ranges
from logsluice.llm.license_templates import TEMPLATES, Template
from logsluice.llm.tables import LookupTable, leaves_only_its_result
from logsluice.llm.words import (
    TokenizedTexts,
    to_list_array,
    document_frequencies,
    map_texts,
    terms,
)
from logsluice.sources.tables import literal_table
from logsluice.sources.workspace import materialize

# The SPDX value for a license file that matches no template.
UNKNOWN = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(?:^|/)(?:(?:un)?licen[sc]e|copying)(?:-[\w.-]+|\.(?:txt|md|rst|lesser))?\z"
)
_SEGMENT_END_PATTERN = r"\n|[.!?]\s"


def scan_licenses(
    files: DataFrame, templates: Sequence[Template] = TEMPLATES, min_cosine: float = 0.8
) -> DataFrame:
    """Return the ``license`` and its source ``license_path`` for each row of ``doc_id``, ``path`` and ``text``.

    ``cosine`` is the similarity of the selected passage, and ``own_licenses`` lists every license the file itself
    declares. A license file that matches no template is ``NOASSERTION`` and overrides those in parent folders.
    If a folder has several, recognized ones take precedence, with ties broken by name. The license is null if
    none applies. A null or empty text declares no license, a null path inherits none, and duplicate rows get the
    same result. Other columns are ignored.
    """
    is_license_file = (
        col("path")
        .rlike(_LICENSE_FILE_PATTERN)
        .eqNullSafe(True)
        .alias("is_license_file")
    )
    files = files.select("doc_id", "path", "text", is_license_file)
    declared = coalesce("license", when(col("is_license_file"), UNKNOWN))
    own_license = when(
        declared.isNotNull(),
        struct(declared.alias("license"), col("path").alias("license_path"), "cosine"),
    )
    folder = array_remove(
        split(regexp_replace("path", r"(?<![^/])[^/]*+\z", ""), "/"), ""
    )
    file_info = files.drop("text").join(
        _detect_declared_licenses(files, templates, min_cosine), "doc_id", "left"
    )
    file_info = materialize(
        file_info.withColumns({"own": own_license, "folder": folder}).drop(
            "license", "cosine"
        )
    )

    preferred_license = min_by(
        "own", struct(col("own.license") == UNKNOWN, "path", "doc_id")
    ).alias("inherited")
    folder_licenses = (
        file_info.filter("is_license_file")
        .groupBy(col("folder").alias("ancestor"))
        .agg(preferred_license)
    )
    ancestors = transform(
        sequence(lit(0), size("folder")), lambda depth: F.slice("folder", 1, depth)
    )
    folder_ancestors = (
        file_info.select("folder")
        .dropna()
        .distinct()
        .withColumn("ancestor", explode(ancestors))
    )
    nearest_license = max_by("inherited", size("ancestor")).alias("inherited")
    ancestor_licenses = LookupTable(folder_licenses, "ancestor").onto(
        folder_ancestors, spread_by="folder"
    )
    inherited_licenses = LookupTable(
        ancestor_licenses.groupBy("folder").agg(nearest_license), "folder"
    )

    resolved = inherited_licenses.onto(file_info, "left").withColumn(
        "applies", coalesce("own", "inherited")
    )
    return resolved.select(
        "doc_id",
        "path",
        "applies.*",
        coalesce("own_licenses", array()).alias("own_licenses"),
    )


@leaves_only_its_result
def _detect_declared_licenses(
    files: DataFrame, templates: Sequence[Template], min_cosine: float
) -> DataFrame:
    """Return the files with a passage that matches a template. The longest such passage determines the ``license``."""
    n_files = files.count()
    doc_frequencies = materialize(document_frequencies(files))

    def compute_normalized_tfidf(passages: DataFrame) -> DataFrame:
        counts = (
            passages.select("key", explode(split("passage", " ")).alias("term"))
            .groupBy("key", "term")
            .count()
        )
        weight = (1 + log("count")) * (
            1 + log((1 + n_files) / (1 + zeroifnull("n_docs")))
        )
        norm = sqrt(F.sum(weight * weight).over(Window.partitionBy("key")))
        return counts.join(doc_frequencies, "term", "left").select(
            "key", "term", (weight / norm).alias("weight")
        )

    template_texts = _join_passage_words(
        terms(pa.array([template.text for template in templates], pa.string()))
    ).to_pylist()
    template_rows = (
        {"key": template_id, "passage": text}
        for template_id, text in enumerate(template_texts)
    )
    template_vectors = materialize(
        compute_normalized_tfidf(
            literal_table(files.sparkSession, template_rows, "key INT, passage STRING")
        )
    )
    titles = _join_passage_words(
        terms(pa.array([template.title for template in templates], pa.string()))
    ).to_pylist()
    titles = {template_id: title for template_id, title in enumerate(titles) if title}
    finder = _PassageFinder(template_vectors.toArrow(), list(titles), min_cosine)
    candidates = map_texts(
        files.drop("path"),
        finder.passages,
        "doc_id BIGINT, n_terms BIGINT, passage STRING",
    )
    candidates = materialize(candidates.withColumn("key", md5("passage")))

    # Notices are heavily duplicated, so score each distinct passage only once.
    distinct_passages = materialize(candidates.select("key", "passage").distinct())
    shared_terms = compute_normalized_tfidf(distinct_passages).join(
        broadcast(template_vectors.toDF("template", "term", "template_weight")), "term"
    )
    cosine = F.round(F.sum(col("weight") * col("template_weight")), 9).alias("cosine")
    matches = (
        shared_terms.groupBy("key", "template")
        .agg(cosine)
        .filter(col("cosine") >= min_cosine)
    )
    missing_title_ids = (
        when(~col("passage").contains(title), template_id)
        for template_id, title in titles.items()
    )
    title_mismatches = distinct_passages.select(
        "key", explode(array(*missing_title_ids).cast("ARRAY<INT>")).alias("template")
    )
    matches = matches.join(title_mismatches, ["key", "template"], "left_anti")
    license_id = get(
        lit([template.license for template in templates]).cast("ARRAY<STRING>"),
        "template",
    )
    best_matches = matches.groupBy("key").agg(
        F.max(struct("cosine", license_id.alias("license"))).alias("match")
    )

    longest_match = F.max(struct("n_terms", "match"))["match"]
    matches_by_file = (
        LookupTable(best_matches, "key")
        .onto(candidates.drop("passage"))
        .groupBy("doc_id")
    )
    return matches_by_file.agg(
        longest_match["license"].alias("license"),
        longest_match["cosine"].alias("cosine"),
        sort_array(collect_set("match.license")).alias("own_licenses"),
    )


class _PassageFinder:
    """Extracts candidate passages that share enough terms with a template to possibly reach ``min_cosine``."""

    def __init__(
        self,
        template_vectors: pa.Table,
        full_text_ids: Sequence[int],
        min_cosine: float,
    ) -> None:
        encoded = template_vectors["term"].combine_chunks().dictionary_encode()
        template_ids = template_vectors["key"].to_numpy()
        self._vocabulary = encoded.dictionary
        self._needed = min_cosine**2 - 1e-8
        self._squares = np.zeros(
            (template_ids.max(initial=0) + 1, len(self._vocabulary))
        )
        self._squares[template_ids, encoded.indices.to_numpy()] = (
            template_vectors["weight"].to_numpy() ** 2
        )
        # Exclude full texts: they have so many common words that surrounding prose would be treated as part of a notice.
        self._notice_terms = (
            template_vectors["term"]
            .filter(pa.array(~np.isin(template_ids, full_text_ids)))
            .unique()
        )

    def passages(self, batch: pa.RecordBatch) -> dict:
        batch = batch.filter(pa.array(self._could_match(terms(batch["text"]))))
        segments = pc.split_pattern_regex(batch["text"], _SEGMENT_END_PATTERN)
        tokens = terms(segments.flatten())
        file_indices = lengths_to_group_ids(
            segments.value_lengths().fill_null(0).to_numpy()
        )
        offsets = tokens.bounds()
        is_notice = 2 * np.diff(tokens.only(self._notice_terms).bounds()) >= np.diff(
            offsets
        )

        def find_runs(mask: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
            """Return the [start, end) range of each run of selected segments within a group."""
            boundaries = np.flatnonzero(
                np.diff(np.where(mask, group_ids, -1), prepend=-2, append=-2)
            )
            return np.column_stack([boundaries[:-1], boundaries[1:]])[
                mask[boundaries[:-1]]
            ]

        in_license_file = batch["is_license_file"].to_numpy(zero_copy_only=False)[
            file_indices
        ]
        groupings = [
            (is_notice, np.arange(len(file_indices))),
            (is_notice, file_indices),
            (in_license_file, file_indices),
        ]
        starts, ends = np.unique(
            np.concatenate([find_runs(*grouping) for grouping in groupings]), axis=0
        ).T
        lengths = offsets[ends] - offsets[starts]
        passage_tokens = TokenizedTexts(
            tokens.vocabulary,
            tokens.codes[concat_ranges(offsets[starts], lengths)],
            lengths_to_group_ids(lengths),
            len(lengths),
        )
        candidate_indices = np.flatnonzero(self._could_match(passage_tokens))
        return {
            "doc_id": batch["doc_id"].take(file_indices[starts[candidate_indices]]),
            "n_terms": lengths[candidate_indices],
            "passage": _join_passage_words(passage_tokens).take(candidate_indices),
        }

    def _could_match(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return a mask of the texts that could reach ``min_cosine`` with some template.

        Cosine similarity is bounded above by the norm of the template vector restricted to the text's terms.
        """
        rows, codes, _ = tokens.only(self._vocabulary).counts()
        squared_bounds = (
            np.bincount(rows, squared_weights[codes], tokens.n_texts)
            for squared_weights in self._squares
        )
        return np.any(
            [squared_bound >= self._needed for squared_bound in squared_bounds], axis=0
        )


def _join_passage_words(tokens: TokenizedTexts) -> pa.Array:
    return pc.binary_join(
        to_list_array(tokens.bounds(), tokens.vocabulary.take(tokens.codes)), " "
    )
