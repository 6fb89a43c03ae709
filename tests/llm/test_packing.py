"""Test that packing preserves all tokens, leaves no gaps and fills each bin as well as a brute-force search."""

import math
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm import support
from tripledger.llm import queries
from tripledger.llm.packing import assemble_sequences, pack_documents, plan_bins
from tripledger.operators import skew


def expected_pieces(pairs, capacity):
    for doc_id, text in pairs:
        ids = np.array([*support.token_ids(text), 0], "<u4")
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            piece_tokens = ids[start : start + capacity]
            yield doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes()


def check_sequence_lengths(rows):
    """Assert that pieces and sequence ids are contiguous, and return the length of each sequence."""
    lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id]
        lengths[row.sequence_id] += row.length
    assert sorted(lengths) == list(range(len(lengths)))
    return list(lengths.values())


def test_sample_documents_pack_into_near_minimal_sequence_count(spark, sample_dir):
    rows = queries.packed_sequences(spark, sample_dir).collect()
    expected = expected_pieces(
        support.read_rows(sample_dir, "documents", "doc_id", "text"), 2048
    )
    assert sorted(row[:5] for row in rows) == sorted(
        (*piece, zlib.crc32(ids)) for *piece, ids in expected
    )
    lengths = check_sequence_lengths(rows)
    assert max(lengths) <= 2048 and len(lengths) <= math.ceil(sum(lengths) / 2048) + 1


@pytest.mark.parametrize("seed", range(30))
def test_each_bin_includes_longest_piece_and_maximizes_fill(seed):
    rng = random.Random(seed)
    capacity = rng.randint(1, 60)
    remaining = Counter(rng.choices(rng.choices(range(1, capacity + 1), k=8), k=40))
    for pattern, num_bins in plan_bins(remaining.copy(), capacity):
        for _ in range(num_bins):
            longest, *other_lengths = sorted(remaining.elements(), reverse=True)
            subset_sums = {longest}
            for length in other_lengths:
                subset_sums |= {
                    total + length
                    for total in subset_sums
                    if total + length <= capacity
                }
            assert (
                pattern <= remaining
                and pattern[longest]
                and sum(pattern.elements()) == max(subset_sums)
            )
            remaining -= pattern
    assert not remaining


def test_plan_stays_small_for_billions_of_pieces():
    counts = {length: 10**10 // (length + 50) for length in range(1, 2049)}
    plan = list(plan_bins(counts, 2048))
    assert len(plan) < 3 * 2048
    assert (
        sum(num_bins for _, num_bins in plan)
        <= 1.0001 * sum(length * count for length, count in counts.items()) / 2048
    )


def test_edge_case_documents_round_trip_through_sequences(
    spark, monkeypatch, as_if_large
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", 0)
    pairs = [
        (None, "no id"),
        (1, None),
        (2, ""),
        (3, "a " * 15),
        (4, "a " * 16),
        (5, support.generate_text(1, 3000)),
    ]
    pairs += [(6, "said again")] * 40
    pieces_df = pack_documents(
        support.with_colliding_columns(support.documents(spark, pairs, partitions=4)),
        capacity=16,
    )
    rows = pieces_df.collect()
    assert Counter((*row[:4], bytes(row.ids)) for row in rows) == Counter(
        expected_pieces(pairs, 16)
    )
    assert max(check_sequence_lengths(rows)) == 16
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df).collect()
    }
    for row in rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset : 4 * (row.offset + row.length)] == row.ids
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_empty_input(spark):
    assert pack_documents(support.documents(spark, [])).collect() == []
