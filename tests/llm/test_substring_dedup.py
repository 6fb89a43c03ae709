"""Tests substring deduplication against a brute-force reference, and graph compaction on a handwritten case."""

import hashlib
import random

import pytest

from tests.llm import support
from tripledger.llm import de_bruijn, queries
from tripledger.llm.substring_dedup import remove_repeated_spans


def test_sample_documents_match_reference(spark, sample_dir):
    doc_rows = support.read_rows(sample_dir, "documents", "doc_id", "text")
    kept_words = support.reference_substring_dedup(doc_rows)
    word_counts = {i: len(support.split_words(text)) for i, text in doc_rows}
    assert sorted(
        map(tuple, queries.repeated_span_removal(spark, sample_dir).collect())
    ) == [
        (
            i,
            word_counts[i],
            word_counts[i] - len(words),
            hashlib.sha256(" ".join(words).encode()).hexdigest(),
        )
        for i, words in kept_words.items()
    ]


@pytest.mark.parametrize(
    ("window", "fingerprint_bits"), [(1, 64), (6, 64), (6, 7), (20, 10)]
)
def test_overlapping_spans_match_reference_despite_fingerprint_collisions(
    spark, window, fingerprint_bits
):
    rng = random.Random(window)
    shared_words = support.generate_text(1, 300).split()
    texts = [" ".join(rng.choices("abc", k=rng.randrange(60))) for _ in range(30)] + [
        "x y " * 40,
        "z " * 21,
    ]
    for seed in range(40):
        starts = (rng.randrange(260) for _ in range(3))
        texts.append(
            "\t".join(
                " ".join(shared_words[start : start + rng.randrange(45)])
                + f" own{seed}"
                for start in starts
            )
        )
    doc_rows = list(
        zip(
            rng.sample(range(-500, 500), len(texts) + 9),
            texts + texts[-9:],
            strict=True,
        )
    )
    rows = remove_repeated_spans(
        support.documents(spark, doc_rows, 3), window, fingerprint_bits
    ).collect()
    assert {
        row.doc_id: support.split_words(row.kept_text) for row in rows
    } == support.reference_substring_dedup(doc_rows, window)
    assert all(
        row.n_removed == sum(span.end - span.start for span in row.removed_spans)
        for row in rows
    )


def test_compacted_paths_end_where_walks_merge_branch_or_terminate(spark):
    walks = [(0, "a b c d e f g"), (100, "a b c d e f g"), (200, "x c d e y")]
    steps = de_bruijn.build_walk_steps(
        spark.createDataFrame(walks, "origin long, text string"), 2, 64
    )
    paths = de_bruijn.compact_paths(de_bruijn.find_repeated_edges(steps))
    assert sorted((row.source, row.n_edges) for row in paths.collect()) == [
        (0, 2),
        (2, 2),
        (4, 2),
    ]


def test_handles_edge_case_rows_and_preserves_remaining_whitespace(spark):
    long_text = support.generate_text(5, 200_000, vocabulary=10**9)
    doc_rows = [
        (None, "a b c"),
        (1, " a b  c\n"),
        (2, "p  q a b c r\ns\na b c t"),
        (3, None),
        (4, ""),
        (5, "a b"),
    ]
    doc_rows += [
        (6, "k l m"),
        (6, "k l m"),
        (7, "u v w 1"),
        (7, "u v w 2"),
        (8, long_text),
        (9, f"new {long_text} end"),
    ]
    result = remove_repeated_spans(
        support.with_colliding_columns(support.documents(spark, doc_rows)), window=3
    )
    rows = sorted(result.collect(), key=lambda row: (row.doc_id or 0, row.n_removed))
    assert [row.kept_text for row in rows[:8]] == [
        "",
        " a b  c\n",
        "p  q r\ns\nt",
        None,
        "",
        "a b",
        "k l m",
        "k l m",
    ]
    assert [tuple(span) for span in rows[2].removed_spans] == [(2, 5), (7, 10)]
    assert [(row.n_words, row.n_removed) for row in rows[8:]] == [
        (4, 0),
        (4, 3),
        (200_000, 0),
        (200_002, 200_000),
    ]
    support.assert_columns_preserved(result, ["n_words"])


def test_handles_empty_input(spark):
    assert remove_repeated_spans(support.documents(spark, [])).collect() == []
