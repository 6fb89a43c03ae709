"""Predict the quality grade raters would give a document, using ordinal regression on hashed text features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from tripledger.llm import arrays, ordinal, words
from tripledger.llm.tables import (
    PassthroughColumns,
    repartition_small_input,
    stage_to_storage,
)
from tripledger.sources.scratch import temp_dir

_FEATURE_BITS = 20
_STEM_BYTES = (5, 7)
_ENDING_BYTES = 2
_VARIETY_STEPS = 10

# Smoothing: add this many pseudo-observations at the mean grade to each feature to down-weight rare ones.
_PRIOR_ROWS = 10


@dataclass(frozen=True)
class QualityModel:
    """An ordinal model with one weight per hashed feature, sorted ``grades`` and the score ``thresholds`` between them."""

    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_ratings: int = 10_000,
    max_features: int = 5_000_000,
    penalty: float = 0.03,
    max_steps: int = 100,
) -> QualityModel:
    """Fit a model to ``ratings``, which has a ``doc_id`` and a numeric ``grade`` column (higher is better).

    To bound memory use, training uses a hash-based sample of at most ``max_ratings`` ratings whose untruncated
    documents have at most ``max_features`` features in total. Each feature is scaled by its strongest association
    with either side of a grade threshold, so ``penalty`` mostly shrinks uninformative features.

    Ratings with a null id, a null or non-finite grade, or no matching document are dropped. If an id has several
    ratings, each applies to every document with that id. Null texts are treated as empty. With only one distinct
    grade the model always predicts it; with none, the model makes no predictions.
    """
    texts = (
        PassthroughColumns(repartition_small_input(docs))
        .documents()
        .select("doc_id", "doc_hash", "text")
    )
    grade = col("grade").cast("double")
    ratings = ratings.select(col("doc_id").cast("long"), grade).filter(
        F.abs(grade) < float("inf")
    )
    sampled_ratings = (
        ratings.join(texts, "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id", "grade"))
        .limit(max_ratings)
    )
    features = arrow_udf(_extract_features_in_chunks, "array<int>")("text")

    with temp_dir(docs.sparkSession) as staging_dir:
        sample = texts.join(broadcast(sampled_ratings), "doc_id").select(
            xxhash64("doc_hash", "grade").alias("draw"),
            "grade",
            features.alias("features"),
        )
        sample = stage_to_storage(
            sample.withColumn("row", monotonically_increasing_id()), staging_dir
        )
        sorted_rows = (
            sample.select("draw", "row", F.size("features"))
            .orderBy("draw", "row")
            .limit(max_ratings)
            .collect()
        )
        sorted_rows = sorted_rows[
            : np.searchsorted(
                np.cumsum([size for *_, size in sorted_rows]), max_features, "right"
            )
        ]
        if not sorted_rows:
            return QualityModel(
                np.zeros(1 << _FEATURE_BITS, np.float32), np.zeros(0), np.zeros(0)
            )
        cutoff_hash, cutoff_row_id, _ = sorted_rows[-1]
        training_table = sample.filter(
            (col("draw") < cutoff_hash)
            | ((col("draw") == cutoff_hash) & (col("row") <= cutoff_row_id))
        ).toArrow()
    return _fit(training_table.sort_by("draw"), penalty, max_steps)


def grade_documents(
    docs: DataFrame, model: QualityModel, min_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Score documents, adding ``expected_grade``, ``tail_probability`` and ``kept`` columns.

    ``tail_probability`` is P(grade >= ``min_grade``), and ``kept`` is true when it is at least
    ``min_probability``. Scoring requires no shuffle.

    Null texts are treated as empty, long texts are not truncated, and identical texts get identical results. A
    model with no grades returns null predictions and keeps every document. Other columns pass through unless they
    share a name with an output column. Empty input returns an empty DataFrame.
    """

    def predict(texts: pa.Array) -> pa.Array:
        offsets, features = arrays.unpack_list_array(_extract_features_in_chunks(texts))
        scores = np.add.reduceat(
            model.weights[features.to_numpy()], offsets[:-1], dtype=np.float64
        )
        tail_probs = ordinal.tail_probabilities(scores, model.thresholds)
        min_level = np.searchsorted(model.grades, min_grade)
        pass_probs = (
            tail_probs[:, min_level]
            if min_level < len(model.grades)
            else np.zeros(len(scores))
        )
        return pa.StructArray.from_arrays(
            [tail_probs @ np.diff(model.grades, prepend=0), pass_probs],
            ["expected", "tail"],
        )

    passthrough = PassthroughColumns(repartition_small_input(docs))
    prediction_schema = "struct<expected: double, tail: double>"
    prediction = lit(None).cast(prediction_schema)
    if len(model.grades):
        prediction = arrow_udf(predict, prediction_schema).asNondeterministic()(
            passthrough["text"].cast("string")
        )
    return passthrough.restore(
        passthrough.rows.withColumn("prediction", prediction),
        expected_grade=col("prediction.expected"),
        tail_probability=col("prediction.tail"),
        kept=coalesce(col("prediction.tail") >= min_probability, lit(True)),
    )


def _fit(sample: pa.Table, penalty: float, max_steps: int) -> QualityModel:
    offsets, features = arrays.unpack_list_array(sample["features"].combine_chunks())
    features = features.dictionary_encode()
    columns = features.indices.to_numpy().astype(np.int64)
    grades, levels = np.unique(sample["grade"].to_numpy(), return_inverse=True)

    scales = np.zeros(len(features.dictionary))
    smoothed_counts = np.bincount(columns) + _PRIOR_ROWS
    for is_above in (levels > level for level in range(len(grades) - 1)):
        z_scores = np.repeat(
            (is_above - is_above.mean()) / is_above.std(), np.diff(offsets)
        )
        scales = np.maximum(
            scales, (np.bincount(columns, z_scores) / smoothed_counts) ** 2
        )
    coefficients, thresholds = ordinal.fit(
        ordinal.CsrMatrix(offsets, columns, scales[columns]), levels, penalty, max_steps
    )

    weights = np.zeros(1 << _FEATURE_BITS, np.float32)
    weights[features.dictionary.to_numpy()] = coefficients * scales
    return QualityModel(weights, thresholds, grades)


def _extract_features_in_chunks(texts: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _extract_features(texts[row_slice])
            for row_slice in words.iter_text_slices(texts)
        ]
    )


def _extract_features(texts: pa.Array) -> pa.ListArray:
    """Return each text's distinct hashed features: terms, stems, suffixes, and length and lexical diversity buckets."""
    term_spans = words.split_terms(texts)
    word_spans = words.split_words(texts)
    term_keys = _distinct_keys(term_spans.counts(), term_spans.hashes())
    suffix_hashes = words.hash_ranges(
        word_spans.data,
        np.maximum(word_spans.starts, word_spans.ends - _ENDING_BYTES),
        word_spans.ends,
    )

    num_distinct = np.bincount(term_keys >> _FEATURE_BITS, minlength=len(texts))
    log_length = np.log2(term_spans.counts() + 1)
    lexical_diversity = (
        _VARIETY_STEPS * np.log2(num_distinct + 1) / np.maximum(log_length, 1)
    )
    bucket_ids = 2 * np.column_stack((log_length, lexical_diversity)).astype(
        np.uint64
    ) + np.array([1, 2], np.uint64)

    feature_groups = [
        (word_spans.counts(), words.mix64(suffix_hashes)),
        (np.full(len(texts), 2), words.mix64(bucket_ids.ravel())),
    ]
    for stem_size in _STEM_BYTES:
        long_term_indices = np.flatnonzero(
            term_spans.ends - term_spans.starts > stem_size
        )
        stem_hashes = words.hash_ranges(
            term_spans.data,
            term_spans.starts[long_term_indices],
            term_spans.starts[long_term_indices] + stem_size,
        )
        feature_groups.append(
            (
                np.diff(np.searchsorted(long_term_indices, term_spans.bounds)),
                words.mix64(stem_hashes),
            )
        )
    keys = arrays.distinct(
        np.concatenate(
            [term_keys, *(_distinct_keys(*group) for group in feature_groups)]
        )
    )
    offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << _FEATURE_BITS)
    return arrays.list_array(
        offsets, (keys & ((1 << _FEATURE_BITS) - 1)).astype(np.int32)
    )


def _distinct_keys(counts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return distinct keys with the text index in the high bits and the feature hash in the low bits."""
    return arrays.distinct(
        (arrays.parent_indices(counts) << _FEATURE_BITS)
        | (hashes >> (64 - _FEATURE_BITS)).view(np.int64)
    )
