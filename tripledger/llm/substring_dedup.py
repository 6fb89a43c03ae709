"""Exact substring deduplication of long word sequences, using a compacted De Bruijn graph of the corpus.

1. Prefilter with minimizers, so that only distinct passages that may contain a repeated window enter the graph.
2. Compact the graph's repeated non-branching paths, so that a span needs only one row per occurrence.
3. Verify the words at each occurrence's coordinates, so that fingerprint collisions cannot cause a removal.
4. Remove every occurrence except the first.

Frequent passages are partially aggregated within each task, so their rows are never all sent to one partition.
"""

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    struct,
)

from tripledger.llm import arrays, de_bruijn, words
from tripledger.llm.tables import (
    DOCUMENT_KEY,
    DOCUMENT_KEY_SCHEMA,
    PassthroughColumns,
    repartition_small_input,
    stage_to_storage,
)
from tripledger.sources.scratch import temp_dir

_POSITION_KEY = [*DOCUMENT_KEY, "start"]
_SPANS_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, start long, end long, digest binary"
_REMOVAL_RESULT_SCHEMA = "struct<text: string, n_words: long, n_removed: long, spans: array<struct<start: long, end: long>>>"

# A coordinate holds the partition id in its high bits and the word offset within the task in this many low bits.
_BITS_PER_TASK = 38


def remove_repeated_spans(
    docs: DataFrame, window: int = 20, fingerprint_bits: int = 64
) -> DataFrame:
    """Remove duplicate spans, adding ``kept_text``, ``n_words``, ``n_removed`` and ``removed_spans`` to each document.

    Text is split on ASCII whitespace without normalization. A word is removed if it falls in a ``window`` of
    consecutive words that also occurs earlier, either in a document with a smaller ``doc_id`` or in the same one.
    Windows are matched against the original input, not the deduplicated text. ``removed_spans`` lists word ranges
    from ``start`` (inclusive) to ``end`` (exclusive). Text with no removals is unchanged; otherwise each gap becomes
    a newline if it contained one, or a space if not. Lowering ``fingerprint_bits`` adds work but does not change
    the result.

    Null text has no words and stays null. Texts shorter than a window are kept, and long texts are not truncated.
    Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same id and text
    are treated as one document and get the same result. Other columns pass through unless an output column has
    the same name. Empty input returns an empty DataFrame.
    """
    if window < 1 or not 1 <= fingerprint_bits <= 64:
        raise ValueError(
            "A window needs at least one word, and a fingerprint 1 to 64 bits."
        )
    passthrough = PassthroughColumns(repartition_small_input(docs))
    df = passthrough.documents()
    with temp_dir(docs.sparkSession) as staging_dir:
        passages_df = _find_candidate_passages(
            df.select(*DOCUMENT_KEY, "text"), window, staging_dir
        )
        first_passages_df = stage_to_storage(
            _get_first_occurrences(passages_df, "origin", "text"), staging_dir
        )
        duplicates_df = _find_repeated_spans(
            first_passages_df, window, fingerprint_bits, staging_dir
        )
        duplicates_df = duplicates_df.union(
            _get_later_occurrences(passages_df, first_passages_df)
        )
        spans_df = stage_to_storage(
            duplicates_df.groupBy(DOCUMENT_KEY).agg(
                collect_set(struct("start", "end")).alias("spans")
            )
        )

    removal_result = col("cut")
    return passthrough.restore(
        df.join(spans_df, DOCUMENT_KEY, "left").withColumn(
            "cut",
            arrow_udf(
                _remove_spans_in_chunks, _REMOVAL_RESULT_SCHEMA
            ).asNondeterministic()("text", "spans"),
        ),
        kept_text=coalesce(removal_result.text, "text"),
        n_words=removal_result.n_words,
        n_removed=removal_result.n_removed,
        removed_spans=removal_result.spans,
    )


def _find_candidate_passages(
    texts: DataFrame, window: int, staging_dir: str
) -> DataFrame:
    """Return the passages that may contain a repeated window, with their positions, digests and coordinates.

    A window's minimizer is the shorter n-gram within it that has the smallest hash. Equal windows have equal
    minimizers, and adjacent windows usually share one, so only about one row is emitted per seven words.
    """
    minimizer_size = max(1, 2 * window // 5)
    with temp_dir(texts.sparkSession) as prefilter_dir:
        minimizers_df = texts.mapInArrow(
            lambda batches: _compute_minimizers(batches, window, minimizer_size),
            "minimizer long, doc_hash long, position int",
        )
        minimizers_df = stage_to_storage(minimizers_df, prefilter_dir)
        repeated_df = stage_to_storage(
            minimizers_df.groupBy("minimizer")
            .count()
            .filter("count > 1")
            .drop("count"),
            prefilter_dir,
        )
        hits_df = minimizers_df.join(repeated_df, "minimizer", "left_semi")
        hits_df = stage_to_storage(
            hits_df.groupBy("doc_hash").agg(collect_set("position").alias("positions")),
            staging_dir,
        )
    passages_df = texts.join(hits_df, "doc_hash").mapInArrow(
        lambda batches: _extract_passages(batches, window, minimizer_size),
        f"{_SPANS_SCHEMA}, origin long, text binary",
    )
    return stage_to_storage(passages_df, staging_dir)


def _find_repeated_spans(
    passages_df: DataFrame, window: int, fingerprint_bits: int, staging_dir: str
) -> DataFrame:
    """Return the spans within distinct passages that duplicate an earlier occurrence."""

    def read_spans(occurrences_df: DataFrame) -> DataFrame:
        requested_spans = collect_list(
            struct("coordinate", (col("n_edges") + window - 1).alias("size"), "source")
        )
        requests_df = passages_df.join(
            occurrences_df.groupBy("origin").agg(requested_spans.alias("wanted")),
            "origin",
        )
        return stage_to_storage(
            requests_df.mapInArrow(_digest_spans, f"{_SPANS_SCHEMA}, source long"),
            staging_dir,
        )

    steps_df = de_bruijn.build_walk_steps(passages_df, window, fingerprint_bits)
    with temp_dir(passages_df.sparkSession) as graph_dir:
        paths_df = stage_to_storage(
            de_bruijn.compact_paths(
                stage_to_storage(de_bruijn.find_repeated_edges(steps_df), graph_dir)
            ),
            staging_dir,
        )
    spans_df = read_spans(steps_df.join(paths_df, "edge"))

    # After a fingerprint collision, a path's occurrences differ. Fall back to comparing their windows individually.
    collisions_df = stage_to_storage(
        spans_df.select("source", "digest")
        .distinct()
        .groupBy("source")
        .count()
        .filter("count > 1"),
        staging_dir,
    )
    if not collisions_df.isEmpty():
        windows_df = steps_df.join(
            paths_df.join(collisions_df, "source", "left_semi"), "edge"
        ).selectExpr(
            "origin",
            "source",
            "explode(sequence(coordinate, coordinate + n_edges - 1)) AS coordinate",
            "1L AS n_edges",
        )
        spans_df = spans_df.join(collisions_df, "source", "left_anti").unionByName(
            read_spans(windows_df)
        )
    return _get_later_occurrences(spans_df, _get_first_occurrences(spans_df))


def _get_first_occurrences(spans: DataFrame, *columns: str) -> DataFrame:
    return (
        spans.groupBy("digest")
        .agg(F.min(struct(*_POSITION_KEY, *columns)).alias("first"))
        .select("first.*")
    )


def _get_later_occurrences(
    spans: DataFrame, first_occurrences_df: DataFrame
) -> DataFrame:
    return spans.join(first_occurrences_df, _POSITION_KEY, "left_anti").select(
        *_POSITION_KEY, "end"
    )


def _compute_minimizers(
    batches: Iterator[pa.RecordBatch], window: int, minimizer_size: int
) -> Iterator[pa.RecordBatch]:
    for chunk in words.split_batches(batches):
        word_spans = words.split_words(chunk["text"])
        starts, counts = word_spans.windows(window)
        if not len(starts):
            continue
        hashes = words.ngram_hashes(word_spans.hashes(), minimizer_size)
        # Pack the position into the low 32 bits so the minimum key is the leftmost n-gram with the smallest hash.
        keys = (hashes << 32) | np.arange(len(hashes), dtype=np.uint64)
        min_keys = keys[: len(keys) - (window - minimizer_size)].copy()
        for offset in range(1, window - minimizer_size + 1):
            np.minimum(min_keys, keys[offset : offset + len(min_keys)], out=min_keys)
        positions = (min_keys[starts] & 0xFFFFFFFF).astype(np.int64)
        run_starts = arrays.run_starts(positions)
        positions = positions[run_starts]
        doc_indices = arrays.parent_indices(counts)[run_starts]
        yield pa.record_batch(
            {
                "minimizer": hashes[positions].view(np.int64),
                "doc_hash": chunk["doc_hash"].take(doc_indices),
                "position": (positions - word_spans.bounds[doc_indices]).astype(
                    np.int32
                ),
            }
        )


def _extract_passages(
    batches: Iterator[pa.RecordBatch], window: int, minimizer_size: int
) -> Iterator[pa.RecordBatch]:
    """Extract runs of consecutive windows around repeated minimizers. Each window belongs to at most one passage."""
    origin = TaskContext.get().partitionId() << _BITS_PER_TASK
    for chunk in words.split_batches(batches):
        bounds, positions = arrays.unpack_list_array(chunk["positions"])
        positions, passage_rows = positions.to_numpy(), []
        for doc_idx, text in enumerate(chunk["text"].cast(pa.binary()).to_pylist()):
            doc_words = (text or b"").split()
            hits = positions[bounds[doc_idx] : bounds[doc_idx + 1]]
            for start, stop in zip(
                *arrays.merge_ranges(
                    np.maximum(hits - (window - minimizer_size), 0), hits + 1
                ),
                strict=True,
            ):
                passage = doc_words[start : stop + window - 1]
                if len(passage) >= window:
                    passage_rows.append(
                        (doc_idx, int(start), len(passage), origin, b" ".join(passage))
                    )
                    origin += len(passage)
        if passage_rows:
            doc_indices, starts, sizes, origins, texts = zip(*passage_rows, strict=True)
            spans = _span_columns(
                chunk,
                np.array(doc_indices),
                np.array(starts),
                np.array(sizes),
                map(_digest, texts),
            )
            yield pa.record_batch(
                {
                    **spans,
                    "origin": pa.array(origins, pa.int64()),
                    "text": pa.array(texts),
                }
            )


def _digest_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up each passage's ``wanted`` spans by coordinate and compute their digests."""
    for chunk in words.split_batches(batches):
        word_spans = words.split_words(chunk["text"])
        bounds, requested_spans = arrays.unpack_list_array(chunk["wanted"])
        coordinates, sizes, sources = (
            field.to_numpy() for field in requested_spans.flatten()
        )
        passage_indices = arrays.parent_indices(np.diff(bounds))
        offsets = coordinates - chunk["origin"].to_numpy()[passage_indices]
        start_indices, data = (
            word_spans.bounds[passage_indices] + offsets,
            word_spans.data.tobytes(),
        )
        byte_ranges = zip(
            word_spans.starts[start_indices].tolist(),
            word_spans.ends[start_indices + sizes - 1].tolist(),
            strict=True,
        )
        digests = (_digest(data[start:end]) for start, end in byte_ranges)
        spans = _span_columns(
            chunk,
            passage_indices,
            chunk["start"].to_numpy()[passage_indices] + offsets,
            sizes,
            digests,
        )
        yield pa.record_batch({**spans, "source": sources})


def _span_columns(
    chunk: pa.RecordBatch,
    row_indices: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
    digests: Iterator[bytes],
) -> dict[str, pa.Array | np.ndarray]:
    key_columns = {name: chunk[name].take(row_indices) for name in DOCUMENT_KEY}
    return {
        **key_columns,
        "start": starts,
        "end": starts + sizes,
        "digest": pa.array(list(digests), pa.binary()),
    }


def _digest(text: bytes) -> bytes:
    return blake2b(text, digest_size=16).digest()


def _remove_spans_in_chunks(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [
            _remove_spans(texts[row_slice], spans[row_slice])
            for row_slice in words.iter_text_slices(texts)
        ]
    )


def _remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Merge each text's spans and remove them. The output text is null for unchanged rows."""
    word_spans = words.split_words(texts)
    bounds, flat_spans = arrays.unpack_list_array(spans)
    starts, ends = (field.to_numpy() for field in flat_spans.flatten())
    deduped_texts = [None] * len(texts)
    merged_spans = [[] for _ in range(len(texts))]
    n_removed = np.zeros(len(texts), np.int64)
    for doc_idx in np.flatnonzero(np.diff(bounds)):
        ranges = arrays.merge_ranges(
            starts[bounds[doc_idx] : bounds[doc_idx + 1]],
            ends[bounds[doc_idx] : bounds[doc_idx + 1]],
        )
        deduped_texts[doc_idx] = _text_without_spans(word_spans, doc_idx, *ranges)
        merged_spans[doc_idx] = list(
            zip(ranges[0].tolist(), ranges[1].tolist(), strict=True)
        )
        n_removed[doc_idx] = (ranges[1] - ranges[0]).sum()
    span_lists = pa.array(
        merged_spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    )
    columns = [
        pa.array(deduped_texts, pa.binary()).view(pa.string()),
        word_spans.counts(),
        n_removed,
        span_lists,
    ]
    return pa.StructArray.from_arrays(
        columns, ["text", "n_words", "n_removed", "spans"]
    )


def _text_without_spans(
    word_spans: words.WordSpans,
    doc_idx: int,
    span_starts: np.ndarray,
    span_ends: np.ndarray,
) -> bytes:
    doc_start, doc_end = word_spans.bounds[doc_idx : doc_idx + 2]
    parts, prev_end_byte = [], None
    for start, end in zip(
        [doc_start, *(doc_start + span_ends)],
        [*(doc_start + span_starts), doc_end],
        strict=True,
    ):
        if start < end:
            if prev_end_byte is not None:
                parts.append(
                    b"\n"
                    if ord("\n")
                    in word_spans.data[prev_end_byte : word_spans.starts[start]]
                    else b" "
                )
            prev_end_byte = word_spans.ends[end - 1]
            parts.append(
                word_spans.data[word_spans.starts[start] : prev_end_byte].tobytes()
            )
    return b"".join(parts)
