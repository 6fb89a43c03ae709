"""Pack documents into training sequences by minimum bin slack (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Pieces of equal length are interchangeable, so bins are planned from a histogram of piece lengths. The
histogram has at most ``capacity`` entries regardless of corpus size. Each piece is then assigned to a slot in
the plan by its rank among pieces of the same length.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from tripledger.llm import arrays, words
from tripledger.llm.tables import (
    PassthroughColumns,
    repartition_small_input,
    stage_to_storage,
)
from tripledger.llm.tokens import CHUNK_BYTES, Encoder, read_tokenizer
from tripledger.operators.skew import broadcast_if_few

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary, task int, rank_in_task long"
_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    end_id: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Return one row per document piece, with its assigned ``sequence_id`` and ``offset`` in that sequence.

    Each document is tokenized and terminated with ``end_id``. Only documents longer than ``capacity`` are split,
    into pieces of that length plus a remainder. ``piece`` is the zero-based piece index, ``start`` is its token
    offset in the document, and ``ids`` holds its ``length`` token ids as little-endian uint32 values. Sequences
    are numbered from 0 and filled contiguously from offset 0.

    The corpus is tokenized once and staged to shared storage, which the returned DataFrame reads from.

    A null or empty text produces only ``end_id``. Every row is packed with its ``doc_id``, including null ids
    and duplicate rows. Slot assignment among pieces of equal length depends on input order. Other columns are
    ignored. Empty input returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token.")
    spark = docs.sparkSession
    tokenizer_definition = read_tokenizer(spark, tokenizer_file)
    texts = repartition_small_input(
        PassthroughColumns(docs).documents().select("doc_id", "text")
    )
    pieces = texts.mapInArrow(
        lambda batches: _tokenize_and_split(
            batches, tokenizer_definition, capacity, end_id
        ),
        _PIECES_SCHEMA,
    )
    pieces = stage_to_storage(pieces, compression="zstd")

    preceding_tasks_window = (
        Window.partitionBy("length")
        .orderBy("task")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = pieces.groupBy("length", "task").count()
    counts = stage_to_storage(
        counts.withColumn(
            "ranks_before", zeroifnull(F.sum("count").over(preceding_tasks_window))
        )
    )
    histogram = (
        counts.groupBy("length")
        .agg(F.sum("count").alias("pieces"), F.count("*").alias("tasks"))
        .collect()
    )
    slots = _build_slot_table(
        spark, plan_bins({row.length: row.pieces for row in histogram}, capacity)
    )

    rank = col("ranks_before") + col("rank_in_task")
    slot_index = col("place")
    return (
        pieces.join(
            broadcast_if_few(counts.drop("count"), sum(row.tasks for row in histogram)),
            ["length", "task"],
        )
        .join(slots, "length")
        .filter((rank >= col("first_rank")) & (rank < col("end_rank")))
        .withColumn("place", rank - col("first_rank"))
        .select(
            "doc_id",
            "piece",
            "start",
            "length",
            "ids",
            expr("first_sequence + place DIV per_sequence").alias("sequence_id"),
            (
                col("first_offset") + slot_index % col("per_sequence") * col("length")
            ).alias("offset"),
        )
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``ids``, ``length``, ``doc_ids`` and ``offsets``."""
    parts = col("parts")
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("length"),
            sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts"),
        )
        .select(
            "sequence_id",
            "length",
            aggregate(parts.ids, lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            parts.doc_id.alias("doc_ids"),
            parts.offset.alias("offsets"),
        )
    )


def plan_bins(
    counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter[int], int]]:
    """Yield each packing pattern (piece counts by length) and the number of bins that use it.

    Each bin gets the longest remaining piece, plus the combination of other pieces that minimises slack. A
    pattern stays optimal until too few pieces of one of its lengths remain, so all its bins are allocated at once.
    """
    remaining = Counter({length: count for length, count in counts.items() if count})
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        remaining[longest] -= 1
        pattern = _find_best_fill(remaining, lengths, capacity - longest)
        remaining[longest] += 1
        pattern[longest] += 1

        num_bins = min(remaining[length] // count for length, count in pattern.items())
        for length, count in pattern.items():
            remaining[length] -= num_bins * count
            if not remaining[length]:
                lengths.remove(length)
        yield pattern, num_bins


def _find_best_fill(
    remaining: Mapping[int, int], lengths: list[int], free_space: int
) -> Counter[int]:
    """Find the combination of pieces with the least slack, using subset-sum dynamic programming on a bitset.

    Longer pieces are tried first and the search stops at an exact fit, saving shorter pieces for later bins.
    """
    sums = 1
    capacity_mask = (2 << free_space) - 1
    steps = []
    for length in reversed(lengths[: bisect_right(lengths, free_space)]):
        available = min(remaining[length], free_space // length)
        count = 1
        # Binary decomposition: groups of 1, 2, 4, ... pieces plus a remainder can represent any available count.
        while count := min(count, available):
            steps.append((sums, length, count))
            sums |= (sums << length * count) & capacity_mask
            available, count = available - count, 2 * count
        if sums >> free_space:
            break

    pattern, total = Counter(), sums.bit_length() - 1
    for previous_sums, length, count in reversed(steps):
        if not previous_sums >> total & 1:
            pattern[length] += count
            total -= length * count
    return pattern


def _build_slot_table(
    spark: SparkSession, plan: Iterator[tuple[Counter[int], int]]
) -> DataFrame:
    """Build a lookup table from rank ranges to sequences and offsets, with one row per pattern and length."""
    rows, next_rank, sequence_id = [], Counter(), 0
    for pattern, num_bins in plan:
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            rows.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + num_bins * count,
                    count,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += num_bins * count
            offset += length * count
        sequence_id += num_bins
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return broadcast_if_few(
        spark.createDataFrame(pa.table(list(columns), names=_SLOT_COLUMNS)), len(rows)
    )


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch],
    tokenizer_definition: str,
    capacity: int,
    end_id: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize and split a partition's documents, ranking each piece among those of the same length."""
    encoder = None
    next_rank = np.zeros(capacity + 1, np.int64)
    for chunk in words.split_batches(batches, CHUNK_BYTES):
        encoder = encoder or Encoder(tokenizer_definition)
        token_ids, offsets = encoder.encode(chunk["text"])
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1

        num_pieces = -(-doc_lengths // capacity)
        doc_indices = arrays.parent_indices(num_pieces)
        piece_indices = arrays.concat_ranges(0, num_pieces)
        lengths = np.minimum(
            doc_lengths[doc_indices] - piece_indices * capacity, capacity
        )

        length_counts = np.bincount(lengths, minlength=capacity + 1)
        ranks = np.empty_like(lengths)
        ranks[np.argsort(lengths, kind="stable")] = arrays.concat_ranges(
            next_rank, length_counts
        )
        next_rank += length_counts
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": lengths,
                "ids": arrays.binary_array(arrays.sizes_to_offsets(lengths), token_ids),
                "task": np.full(
                    len(doc_indices), TaskContext.get().partitionId(), np.int32
                ),
                "rank_in_task": ranks,
            }
        )
