"""Detect test items in training documents: retrieve candidates with BM25, then verify question and answer overlap.

The items are indexed and the corpus is streamed as queries, so documents are searched within their partitions
and only the hits are shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    greatest,
    least,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tripledger.llm import arrays, words
from tripledger.llm.block_max import BlockMaxIndex
from tripledger.llm.tables import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    WORD_PATTERN,
    PassthroughColumns,
    repartition_small_input,
    stage_to_storage,
)
from tripledger.sources.scratch import temp_dir

_EVIDENCE_COLUMNS = ("score", "question_overlap", "answer_overlap")
_HITS_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, item long, is_leak boolean, " + ", ".join(
    f"{name} double" for name in _EVIDENCE_COLUMNS
)


@dataclass(frozen=True)
class LeakSearchConfig:
    """Settings for retrieving and verifying test items.

    Items are indexed in segments of ``segment_terms`` terms. Passages are twice as long and overlap by half, so a
    copied segment is fully contained in one. A passage retrieves a segment if its BM25 score, with parameters
    ``k1`` and ``b``, is at least ``min_score`` times the segment's score against its own text.

    Overlap is the fraction of question or answer terms covered by matching n-grams near the passage, where n is
    ``min_run``, or the term count if that is smaller. A match is a leak if both overlaps meet their minimums.

    The halves of a continuation are not a real question and answer, so it also counts as a leak if it is
    retrieved and its overall overlap reaches ``min_item_overlap``, or if a document contains ``excerpt_terms``
    consecutive terms from it. Excerpts are looked up by hash, so they are found regardless of score.

    Each index holds about ``max_index_terms`` terms. Larger item sets need multiple passes over the corpus, which
    does not affect the results.
    """

    min_score: float = 0.6
    min_question_overlap: float = 0.5
    min_answer_overlap: float = 0.5
    min_run: int = 3
    segment_terms: int = 64
    k1: float = 1.2
    b: float = 0.75
    max_index_terms: int = 1_000_000
    min_item_overlap: float = 0.6
    excerpt_terms: int = 20

    def __post_init__(self):
        sizes = (
            self.min_run,
            self.segment_terms,
            self.max_index_terms,
            self.excerpt_terms,
        )
        if not 0.01 <= self.min_score <= 1 or min(sizes) < 1:
            raise ValueError(
                "The least score must lie between 0.01 and 1, and all sizes must be positive."
            )


def as_continuations(items: DataFrame) -> DataFrame:
    """Convert ``text`` items to continuation tasks, using the first half as the question and the rest as the answer."""
    tokens = regexp_extract_all("text", lit(WORD_PATTERN), 0)
    midpoint = ceil(F.size(tokens) / 2).cast("int")
    return items.select(
        "item_id",
        array_join(F.slice(tokens, 1, midpoint), " ").alias("question"),
        array_join(F.slice(tokens, midpoint + 1, midpoint), " ").alias("answer"),
        lit(True).alias("is_continuation"),
    )


def flag_contaminated(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Add a ``contaminated`` flag and the retrieved ``matches``, best first, to each document.

    Items have ``item_id``, ``question`` and ``answer`` columns. Each match holds ``is_leak``, the ``score``,
    ``question_overlap`` and ``answer_overlap`` of its best passage, and the ``item_id``. Matching ignores case
    and punctuation. Items whose optional ``is_continuation`` column is true are also checked for leaked excerpts.

    A question or answer that is null or has no terms gets an overlap of 1. An item missing both never matches,
    and items are deduplicated. Null and empty texts are clean, and long texts are not truncated. Rows are
    evaluated on their text alone, even with null or duplicate IDs. Other columns pass through unless an output
    column has the same name. With no items, all documents are clean. Empty input returns an empty result.
    """
    passthrough = PassthroughColumns(docs)
    matches = _matches(docs, items, config)
    return passthrough.restore(
        passthrough.documents().join(matches, DOCUMENT_KEY, "left"),
        contaminated=coalesce("contaminated", lit(False)),
        matches=coalesce("matches", array()),
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, config: LeakSearchConfig = LeakSearchConfig()
) -> DataFrame:
    """Drop the rows that ``flag_contaminated`` would flag and return the rest unchanged."""
    passthrough = PassthroughColumns(docs)
    contaminated_keys = stage_to_storage(
        _matches(docs, items, config).filter("contaminated").select(DOCUMENT_KEY)
    )
    return passthrough.restore(
        passthrough.documents().join(contaminated_keys, DOCUMENT_KEY, "left_anti")
    )


def _matches(docs: DataFrame, items: DataFrame, config: LeakSearchConfig) -> DataFrame:
    """Return ``contaminated`` and ``matches`` for each document key with at least one hit."""
    spark = docs.sparkSession
    texts = (
        PassthroughColumns(repartition_small_input(docs))
        .documents()
        .select(*DOCUMENT_KEY, "text")
    )
    with temp_dir(spark) as folder:
        items = stage_to_storage(_hash_item_terms(items), folder)
        segments = _split_into_segments(items, config.segment_terms)
        num_segments, num_terms = segments.agg(
            count("*"), F.sum(F.size("terms"))
        ).first()
        hit_dfs = [spark.createDataFrame([], _HITS_SCHEMA)]
        if num_segments:
            postings = stage_to_storage(
                _postings(segments, num_segments, num_terms / num_segments, config),
                folder,
            )
            num_shards = math.ceil(num_terms / config.max_index_terms)
            shard_filters = (
                pmod(xxhash64("item"), lit(num_shards)) == shard
                for shard in range(num_shards)
            )
            hit_dfs = [
                _search(
                    texts,
                    items.filter(in_shard),
                    postings.filter(in_shard),
                    config,
                    folder,
                )
                for in_shard in shard_filters
            ]

        hits = reduce(DataFrame.union, hit_dfs).join(
            items.select("item", "item_id"), "item"
        )
        matches = sort_array(
            collect_set(struct("is_leak", *_EVIDENCE_COLUMNS, "item_id")), asc=False
        )
        doc_matches = hits.groupBy(DOCUMENT_KEY).agg(
            bool_or("is_leak").alias("contaminated"), matches.alias("matches")
        )
        return stage_to_storage(doc_matches)


def _hash_item_terms(items: DataFrame) -> DataFrame:
    """Hash item ``terms``, deduplicate the items and assign IDs. ``question_terms`` is the question's term count."""

    def hash_terms(texts: pa.Array) -> pa.Array:
        chunks = (
            words.split_terms(texts[rows]) for rows in words.iter_text_slices(texts)
        )
        return pa.concat_arrays(
            [
                arrays.list_array(chunk.bounds, chunk.hashes().view(np.int64))
                for chunk in chunks
            ]
        )

    hash_terms_udf = arrow_udf(hash_terms, "array<long>").asNondeterministic()
    hashed_cols = (
        hash_terms_udf(col(name).cast("string")).alias(name)
        for name in ("question", "answer")
    )
    is_continuation = (
        col("is_continuation").eqNullSafe(True)
        if "is_continuation" in items.columns
        else lit(False)
    )
    return (
        items.select("item_id", is_continuation.alias("is_continuation"), *hashed_cols)
        .withColumns(
            {
                "terms": concat("question", "answer"),
                "question_terms": F.size("question"),
            }
        )
        .drop("question", "answer")
        .filter(F.size("terms") > 0)
        .distinct()
        .withColumn("item", monotonically_increasing_id())
    )


def _split_into_segments(items: DataFrame, size: int) -> DataFrame:
    """Split item terms into segments. The last segment overlaps the previous one to avoid a short remainder."""
    last_start = greatest(F.size("terms") - size, lit(0))
    starts = sequence(lit(0), F.size("terms") - 1, lit(size))
    segments = transform(
        starts, lambda start: F.slice("terms", least(start, last_start) + 1, size)
    )
    return items.select("item", posexplode(segments).alias("segment", "terms"))


def _postings(
    segments: DataFrame, num_segments: int, mean_length: float, config: LeakSearchConfig
) -> DataFrame:
    """Compute the BM25 ``weight`` of each ``term`` in each segment, normalized to sum to 1 per segment."""
    term_counts = segments.select(
        "item",
        "segment",
        F.size("terms").alias("length"),
        explode("terms").alias("term"),
    )
    term_counts = term_counts.groupBy(term_counts.columns).agg(count("*").alias("tf"))
    tf, df = col("tf"), col("df")
    idf = log1p((num_segments - df + 0.5) / (df + 0.5))
    bm25 = (
        idf
        * tf
        * (config.k1 + 1)
        / (tf + config.k1 * (1 - config.b + config.b * col("length") / mean_length))
    )
    weight = bm25 / F.sum(bm25).over(Window.partitionBy("item", "segment"))
    doc_frequencies = term_counts.groupBy("term").agg(count("*").alias("df"))
    return term_counts.join(doc_frequencies, "term").select(
        "item", "segment", "term", weight.alias("weight")
    )


def _search(
    texts: DataFrame,
    items: DataFrame,
    postings: DataFrame,
    config: LeakSearchConfig,
    folder: str,
) -> DataFrame:
    """Broadcast one size-limited index shard to the executors and query it with every passage."""
    tables = items.drop("item_id").toArrow().sort_by("item"), postings.toArrow()
    broadcast_tables = texts.sparkSession.sparkContext.broadcast(tables)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if broadcast_tables.value[0].num_rows:
            searcher = _IndexSearcher(*broadcast_tables.value, config)
            for chunk in words.split_batches(batches):
                yield from searcher.hits(chunk)

    try:
        return stage_to_storage(
            texts.mapInArrow(search_partition, _HITS_SCHEMA), folder
        )
    finally:
        broadcast_tables.destroy()


class _IndexSearcher:
    """Task-local searcher over the items in one index shard."""

    def __init__(self, items: pa.Table, postings: pa.Table, config: LeakSearchConfig):
        self._search = config
        self._items = items["item"].to_numpy()
        self._question_terms = items["question_terms"].to_numpy()
        self._bounds, terms = arrays.unpack_list_array(items["terms"].combine_chunks())
        self._terms = terms.to_numpy().view(np.uint64)
        item_indices = np.searchsorted(self._items, postings["item"].to_numpy())
        segments, entries = np.unique(
            (item_indices << 32) | postings["segment"].to_numpy(), return_inverse=True
        )
        self._item_of_entry = (segments >> 32).tolist()
        terms = postings["term"].to_numpy().view(np.uint64)
        weights = postings["weight"].to_numpy()
        self._index = BlockMaxIndex(terms, entries, weights)

        item_order = np.argsort(item_indices, kind="stable")
        self._postings = (
            terms[item_order],
            postings["segment"].to_numpy()[item_order],
            weights[item_order],
        )
        self._posting_bounds = arrays.sizes_to_offsets(np.bincount(item_indices))

        self._is_continuation = items["is_continuation"].to_numpy()
        excerpt_hashes = words.ngram_hashes(self._terms, config.excerpt_terms)
        item_indices = arrays.parent_indices(np.diff(self._bounds))[
            : len(excerpt_hashes)
        ]
        is_valid = self._is_continuation[item_indices] & (
            np.arange(len(item_indices)) + config.excerpt_terms
            <= self._bounds[item_indices + 1]
        )
        self._excerpts, excerpt_ids = np.unique(
            excerpt_hashes[is_valid], return_inverse=True
        )
        pairs = arrays.distinct((excerpt_ids << 32) | item_indices[is_valid])
        self._excerpt_items = pairs & 0xFFFFFFFF
        self._excerpt_bounds = arrays.sizes_to_offsets(np.bincount(pairs >> 32))

    def hits(self, chunk: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Yield the best match for each (document, retrieved item) pair."""
        tokens = words.split_terms(chunk["text"])
        stride = self._search.segment_terms
        hashes = tokens.hashes()
        num_passages = np.maximum((tokens.counts() - 1) // stride, 1)
        doc_indices = arrays.parent_indices(num_passages)
        starts = tokens.bounds[doc_indices] + stride * arrays.concat_ranges(
            0, num_passages
        )
        sizes = np.minimum(tokens.bounds[doc_indices + 1] - starts, 2 * stride)
        term_ids = self._index.term_numbers(hashes)[arrays.concat_ranges(starts, sizes)]

        scores = {}
        for passage, entry, score in self._index.search(
            arrays.parent_indices(sizes), term_ids, self._search.min_score
        ):
            pair = passage, self._item_of_entry[entry]
            scores[pair] = max(score, scores.get(pair, score))
        excerpt_hits = self._excerpted(hashes, starts, tokens.bounds[doc_indices + 1])
        for passage, item in excerpt_hits - scores.keys():
            scores[passage, item] = self._score(
                item, hashes[starts[passage] :][: sizes[passage]]
            )

        best_matches = {}
        for (passage, item), score in scores.items():
            doc, start = doc_indices[passage], starts[passage]
            margin = self._bounds[item + 1] - self._bounds[item] + stride
            doc_start, doc_end = tokens.bounds[doc : doc + 2]
            context = hashes[
                max(start - margin, doc_start) : min(
                    start + 2 * stride + margin, doc_end
                )
            ]
            evidence = self._verify(
                item, context, score, (passage, item) in excerpt_hits
            )
            best_matches[doc, item] = max(
                evidence, best_matches.get((doc, item), evidence)
            )
        if best_matches:
            rows, item_indices = np.array(list(best_matches)).T
            key_cols = {name: chunk[name].take(rows) for name in DOCUMENT_KEY}
            evidence = zip(
                ("is_leak", *_EVIDENCE_COLUMNS),
                map(list, zip(*best_matches.values(), strict=True)),
                strict=True,
            )
            yield pa.record_batch(
                {**key_cols, "item": self._items[item_indices], **dict(evidence)}
            )

    def _excerpted(
        self, hashes: np.ndarray, starts: np.ndarray, doc_ends: np.ndarray
    ) -> set[tuple[int, int]]:
        """Return the (passage, item) pairs where an excerpt of the item starts in the passage."""
        excerpt_ids = arrays.lookup_indices(
            self._excerpts, words.ngram_hashes(hashes, self._search.excerpt_terms)
        )
        positions = np.flatnonzero(excerpt_ids >= 0)
        passages = np.searchsorted(starts, positions, "right") - 1
        is_within_doc = positions + self._search.excerpt_terms <= doc_ends[passages]
        return {
            (passage, item)
            for passage, excerpt_id in zip(
                passages[is_within_doc].tolist(),
                excerpt_ids[positions[is_within_doc]],
                strict=True,
            )
            for item in self._excerpt_items[
                self._excerpt_bounds[excerpt_id] : self._excerpt_bounds[excerpt_id + 1]
            ].tolist()
        }

    def _score(self, item: int, passage_terms: np.ndarray) -> float:
        """Return the item's highest segment score, without applying the score threshold."""
        item_slice = slice(*self._posting_bounds[item : item + 2])
        terms, segments, weights = (column[item_slice] for column in self._postings)
        return float(
            np.bincount(segments, weights * np.isin(terms, passage_terms)).max()
        )

    def _verify(
        self, item: int, context: np.ndarray, score: float, has_excerpt: bool
    ) -> tuple[bool, float, float, float]:
        terms = self._terms[self._bounds[item] : self._bounds[item + 1]]
        parts = np.split(terms, [self._question_terms[item]])
        question_overlap, answer_overlap = (
            _overlap_ratio(part, context, self._search.min_run) for part in parts
        )
        is_leak = (
            question_overlap >= self._search.min_question_overlap
            and answer_overlap >= self._search.min_answer_overlap
        )
        if self._is_continuation[item] and not is_leak:
            is_leak = (
                has_excerpt
                or _overlap_ratio(terms, context, self._search.min_run)
                >= self._search.min_item_overlap
            )
        return is_leak, round(score, 9), question_overlap, answer_overlap


def _overlap_ratio(terms: np.ndarray, context: np.ndarray, min_run: int) -> float:
    """Return the fraction of ``terms`` covered by n-grams that also occur in ``context``."""
    if not len(terms):
        return 1.0
    ngram_size = min(min_run, len(terms))
    is_shared = np.isin(
        words.ngram_hashes(terms, ngram_size), words.ngram_hashes(context, ngram_size)
    )
    return float(
        np.count_nonzero(np.convolve(is_shared, np.ones(ngram_size))) / len(terms)
    )
