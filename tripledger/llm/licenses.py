"""Detect each file's licence by TF-IDF cosine similarity to templates, falling back to the nearest licence file."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrow_udf,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    max_by,
    min_by,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from tripledger.llm import arrays, words
from tripledger.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES, Template
from tripledger.llm.tables import (
    PassthroughColumns,
    repartition_small_input,
    stage_to_storage,
)

UNKNOWN_LICENSE = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?i)^((un)?licen[cs]e|copying)([-_][a-z0-9-]+(\.\d+)*)?(\.(txt|md|rst|lesser|lib))?$"
_MAX_PRODUCTS_PER_BATCH = 1 << 20

# Any two long legal texts have high cosine similarity, so templates with at least this many terms also need n-gram overlap.
_LONG_TEMPLATE_TERMS = 500
_RUN_TERMS = 3


def scan_licenses(
    files: DataFrame, templates: Sequence[Template] = TEMPLATES, min_cosine: float = 0.8
) -> DataFrame:
    """Replace each file's ``text`` with its detected ``license``. Also requires ``repo`` and ``path`` columns.

    Every line, paragraph and comment block, as well as the full text, is compared with the templates, so a
    header is detected anywhere in the file. The highest ``cosine`` of at least ``min_cosine`` is selected, but any
    licence takes precedence over "all rights reserved"; ties go to the earlier template. An unmatched file
    inherits from the nearest enclosing directory in its repository that has a file such as LICENSE or COPYING.
    ``basis`` is ``own`` or ``inherited``, and ``license_path`` is the file the licence came from. All four output
    columns are null if no licence is matched or inherited.

    To match the full text of a long licence, a passage must also contain at least half of that text's trigrams.

    An unmatched licence file yields ``NOASSERTION`` instead of falling back to a parent directory. Multiple licence
    files in a directory are ranked by highest cosine, then by path. Paths are split on ``/``, skipping empty and
    ``.`` segments. Null and empty texts never match, and long texts are not truncated. A file with a null
    repository or path neither inherits nor propagates a licence. Duplicate rows are preserved. Other columns pass
    through unless they share a name with an output column. Empty input returns an empty DataFrame.
    """
    if not templates or not 0 < min_cosine <= 1:
        raise ValueError(
            "There must be a template, and the least cosine must be above 0 and at most 1."
        )
    matcher = _TemplateMatcher(templates, min_cosine)
    passthrough = PassthroughColumns(repartition_small_input(files))

    def match_batch(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                matcher.best(texts[row_slice])
                for row_slice in words.iter_text_slices(texts)
            ]
        )

    repo = passthrough["repo"].cast("string")
    path = passthrough["path"].cast("string")
    segments = F.filter(split(path, "/"), lambda segment: ~segment.isin("", "."))
    folder = F.slice(array_prepend(segments, repo), 1, greatest(size(segments), lit(1)))
    scanned = passthrough.rows.withColumns(
        {
            "found": arrow_udf(match_batch, "struct<license: string, cosine: double>")(
                passthrough["text"].cast("string")
            ),
            "folder": when(repo.isNotNull(), folder),
            "is_license_file": try_element_at(segments, lit(-1)).rlike(
                _LICENSE_FILE_PATTERN
            ),
        }
    )
    passthrough.forget("text")
    best_match = col("found")
    is_license_file = col("is_license_file")
    license_info = struct(
        coalesce(best_match.license, lit(UNKNOWN_LICENSE)).alias("license"),
        best_match.cosine.alias("cosine"),
        path.alias("path"),
    )
    own_license = when(best_match.license.isNotNull() | is_license_file, license_info)
    scanned = stage_to_storage(
        scanned.select(
            *passthrough.columns, "folder", is_license_file, own_license.alias("own")
        )
    )

    resolved = coalesce("own", "inherited")
    return passthrough.restore(
        scanned.join(
            stage_to_storage(_resolve_inherited_licenses(scanned)), "folder", "left"
        ),
        license=resolved.license,
        cosine=resolved.cosine,
        basis=when(col("own").isNotNull(), "own").when(
            col("inherited").isNotNull(), "inherited"
        ),
        license_path=resolved.path,
    )


def _resolve_inherited_licenses(files: DataFrame) -> DataFrame:
    """Return the ``inherited`` licence of each ``folder``, taken from itself or its nearest licensed ancestor.

    A ``folder`` is an array of the repository followed by path segments. The join runs on distinct folders
    rather than files, so a large flat directory is a single row. A repository root is a skewed join key because
    it is an ancestor of every folder, but each ancestor has only one licence row, so Spark can split that key.
    """
    files = files.filter("folder IS NOT NULL")
    own_license = col("own")
    sort_key = struct(
        own_license.license == UNKNOWN_LICENSE,
        own_license.license == ALL_RIGHTS_RESERVED,
        -own_license.cosine,
        own_license.path,
        own_license.license,
    )
    licenses_by_folder = files.filter("is_license_file").groupBy(
        col("folder").alias("ancestor")
    )
    return (
        files.select("folder")
        .distinct()
        .withColumn("ancestor", explode(_prefixes(col("folder"))))
        .join(
            stage_to_storage(
                licenses_by_folder.agg(min_by(own_license, sort_key).alias("evidence"))
            ),
            "ancestor",
        )
        .groupBy("folder")
        .agg(max_by("evidence", size("ancestor")).alias("inherited"))
    )


def _prefixes(segments: Column) -> Column:
    return transform(segments, lambda _, depth: F.slice(segments, 1, depth + 1))


class _TemplateMatcher:
    """Match texts against an inverted index of L2-normalised TF-IDF template vectors.

    IDF is based on the number of licences that use a term, so out-of-vocabulary terms get the highest weight.
    """

    def __init__(self, templates: Sequence[Template], min_cosine: float):
        self._min_cosine = min_cosine - 1e-9
        self._licenses = np.array([template.license for template in templates], object)
        spans = words.split_terms(pa.array([template.text for template in templates]))
        self._vocabulary, term_ids = np.unique(spans.hashes(), return_inverse=True)
        self._runs = {
            template_id: _runs(hashes)
            for template_id, hashes in enumerate(
                np.split(spans.hashes(), spans.bounds[1:-1])
            )
            if len(hashes) >= _LONG_TEMPLATE_TERMS
        }
        term_ids, self._templates, counts = _count_pairs(
            term_ids, arrays.parent_indices(spans.counts())
        )

        license_names, license_ids = np.unique(self._licenses, return_inverse=True)
        licenses_per_term = np.bincount(
            _count_pairs(term_ids, license_ids[self._templates])[0]
        )
        self._idf = 1 + np.log((1 + len(license_names)) / (1 + licenses_per_term))
        self._unknown_idf = 1 + np.log(1 + len(license_names))
        weights = counts * self._idf[term_ids]
        self._weights = (
            weights / np.sqrt(np.bincount(self._templates, weights**2))[self._templates]
        )
        self._postings = np.searchsorted(term_ids, np.arange(len(self._vocabulary) + 1))

    def best(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``license`` and ``cosine`` of each text's best-matching passage, or nulls if none matches."""
        spans = words.split_terms(texts)
        hashes = spans.hashes()
        term_ids = arrays.lookup_indices(self._vocabulary, hashes)
        # Out-of-vocabulary terms only affect the vector norm, so 31 hash bits are enough to distinguish them.
        term_ids = np.where(
            term_ids < 0,
            len(self._vocabulary) + (hashes >> 33).view(np.int64),
            term_ids,
        )

        starts, ends = _find_passage_spans(spans)
        best_matches = [(False, 0.0, 0)] * len(texts)
        doc_indices = np.searchsorted(spans.bounds, starts, "right") - 1
        for passage_id, template_id, cosine in self._matches(
            term_ids, starts, ends - starts
        ):
            candidate = (
                self._licenses[template_id] != ALL_RIGHTS_RESERVED,
                round(cosine, 9),
                -template_id,
            )
            if candidate > best_matches[doc_indices[passage_id]] and self._has_wording(
                hashes[starts[passage_id] : ends[passage_id]], template_id
            ):
                best_matches[doc_indices[passage_id]] = candidate
        licenses = pa.array(
            [
                self._licenses[-neg_template_id] if cosine else None
                for _, cosine, neg_template_id in best_matches
            ],
            pa.string(),
        )
        cosines = pa.array(
            [cosine or None for _, cosine, _ in best_matches], pa.float64()
        )
        return pa.StructArray.from_arrays([licenses, cosines], ["license", "cosine"])

    def _has_wording(self, hashes: np.ndarray, template_id: int) -> bool:
        """Check that the passage contains at least half of the template's n-grams. Short templates always pass."""
        ngrams = self._runs.get(template_id)
        return ngrams is None or (
            2 * len(hashes) >= len(ngrams)
            and np.isin(ngrams, _runs(hashes)).mean() >= 0.5
        )

    def _matches(
        self, term_ids: np.ndarray, starts: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(passage_id, template_id, cosine)`` for every pair that meets the similarity threshold."""
        passage_ids, term_ids, counts = _count_pairs(
            arrays.parent_indices(sizes), term_ids[arrays.concat_ranges(starts, sizes)]
        )
        in_vocabulary = term_ids < len(self._vocabulary)
        weights = (
            counts
            * np.append(self._idf, self._unknown_idf)[
                np.minimum(term_ids, len(self._vocabulary))
            ]
        )
        weights /= np.sqrt(np.bincount(passage_ids, weights**2))[passage_ids]

        # Prune passages that cannot match: the norm of their in-vocabulary weights is an upper bound on the cosine.
        may_match = (
            np.bincount(passage_ids, weights**2 * in_vocabulary) >= self._min_cosine**2
        )
        mask = in_vocabulary & may_match[passage_ids]
        passage_ids = passage_ids[mask]
        term_ids = term_ids[mask]
        weights = weights[mask]

        offsets = np.append(arrays.run_starts(passage_ids), len(passage_ids))
        num_templates = len(self._licenses)
        for batch in arrays.slice_by_budget(
            np.diff(offsets) * num_templates, _MAX_PRODUCTS_PER_BATCH
        ):
            term_slice = slice(offsets[batch.start], offsets[batch.stop])
            lengths = np.diff(self._postings)[term_ids[term_slice]]
            postings = arrays.concat_ranges(
                self._postings[term_ids[term_slice]], lengths
            )
            rows = np.repeat(
                arrays.parent_indices(np.diff(offsets[batch.start : batch.stop + 1])),
                lengths,
            )
            products = np.repeat(weights[term_slice], lengths) * self._weights[postings]
            cosines = np.bincount(
                rows * num_templates + self._templates[postings], products
            )
            for flat_index in np.flatnonzero(cosines >= self._min_cosine).tolist():
                yield passage_ids[
                    offsets[batch.start + flat_index // num_templates]
                ], flat_index % num_templates, float(cosines[flat_index])


def _runs(hashes: np.ndarray) -> np.ndarray:
    return arrays.distinct(words.ngram_hashes(hashes, _RUN_TERMS))


def _find_passage_spans(spans: words.WordSpans) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end term offsets of each distinct line, paragraph, block and full text.

    A paragraph ends at any line without terms, such as a bare comment marker. A block ends only at a blank line.
    """
    newlines = np.flatnonzero(spans.data == ord("\n"))
    line_ends = np.searchsorted(spans.starts, newlines)
    is_blank = ~np.logical_or.reduceat(~words.is_space(spans.data), newlines)
    split_points = (
        line_ends,
        line_ends[:-1][np.diff(line_ends) == 0],
        line_ends[is_blank],
        spans.bounds,
    )
    offsets_by_level = (
        arrays.distinct(np.concatenate((spans.bounds, points)))
        for points in split_points
    )
    packed_spans = arrays.distinct(
        np.concatenate(
            [(offsets[:-1] << 32) | offsets[1:] for offsets in offsets_by_level]
        )
    )
    return packed_spans >> 32, packed_spans & 0xFFFFFFFF


def _count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs of 32-bit integers and their counts."""
    pairs = np.sort((first << 32) | second)
    starts = arrays.run_starts(pairs)
    return (
        pairs[starts] >> 32,
        pairs[starts] & 0xFFFFFFFF,
        np.diff(starts, append=len(pairs)),
    )
