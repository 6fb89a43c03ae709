"""Tests that histogram statistics match those computed directly from per-document token counts."""

import math
from collections import Counter
from fractions import Fraction

import pytest

from tests.llm import support
from tripledger.llm import queries
from tripledger.llm.token_counts import (
    length_histogram,
    length_quantiles,
    truncated_totals,
    with_suffix_sums,
)


def assert_histogram_statistics(histogram, lengths):
    sorted_lengths = sorted(lengths)
    assert sorted(map(tuple, histogram.collect())) == [
        (
            length,
            count,
            sum(other >= length for other in lengths),
            sum(other for other in lengths if other >= length),
            sum(min(other, length) for other in lengths),
            pytest.approx(sum(other <= length for other in lengths) / len(lengths)),
            len(lengths),
            sum(lengths),
            max((other for other in lengths if other < length), default=-1),
        )
        for length, count in sorted(Counter(lengths).items())
    ]
    limits = sorted(
        {
            0,
            1,
            2,
            512,
            sorted_lengths[len(sorted_lengths) // 2],
            sorted_lengths[-1] - 1,
            sorted_lengths[-1],
            sorted_lengths[-1] + 5,
        }
    )
    kept_tokens = {
        limit: sum(min(length, limit) for length in lengths) for limit in limits
    }
    assert sorted(map(tuple, truncated_totals(histogram, limits).collect())) == [
        (
            limit,
            sum(length > limit for length in lengths),
            kept_tokens[limit],
            sum(lengths) - kept_tokens[limit],
        )
        for limit in limits
    ]
    quantiles = [0, 0.07, 0.5, 0.99, 1]
    assert dict(length_quantiles(histogram, quantiles).collect()) == {
        q: sorted_lengths[max(math.ceil(Fraction(str(q)) * len(sorted_lengths)), 1) - 1]
        for q in quantiles
    }


def test_sample_histogram_matches_reference(spark, sample_dir):
    lengths = [
        len(support.token_ids(text))
        for (text,) in support.read_rows(sample_dir, "documents", "text")
    ]
    assert_histogram_statistics(
        queries.token_length_histogram(spark, sample_dir), lengths
    )


def test_counts_edge_case_rows_and_merges_histograms(spark):
    texts = [
        None,
        "",
        " ",
        "one",
        "one",
        "two",
        "two words",
        support.generate_text(1, 30_000),
    ]
    lengths = [len(support.token_ids(text)) for text in texts]
    histogram = length_histogram(
        support.with_colliding_columns(
            support.documents(spark, [(None, t) for t in texts])
        )
    )
    assert_histogram_statistics(histogram, lengths)
    assert_histogram_statistics(
        with_suffix_sums(histogram.union(histogram)), 2 * lengths
    )


def test_handles_empty_input(spark):
    histogram = length_histogram(support.documents(spark, []))
    assert histogram.isEmpty()
    assert (
        truncated_totals(histogram, [8]).isEmpty()
        and length_quantiles(histogram, [1]).isEmpty()
    )
