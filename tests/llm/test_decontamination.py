"""Test retrieval against exhaustive scoring, and contamination detection on injected benchmark items."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm import support
from tripledger.llm import block_max, queries
from tripledger.llm.decontamination import (
    LeakSearchConfig,
    as_continuations,
    drop_contaminated,
    flag_contaminated,
)

ITEMS_SCHEMA = "item_id long, question string, answer string"


def collect_leaked_item_ids(result_df):
    rows = result_df.filter("contaminated").collect()
    return {
        row.doc_id: sorted(match.item_id for match in row.matches if match.is_leak)
        for row in rows
    }


@pytest.mark.parametrize("threshold", [0.05, 1.5, 4.0, 99.0])
def test_block_max_wand_matches_exhaustive_scoring(threshold, monkeypatch):
    monkeypatch.setattr(block_max, "_CURSORS_AT_ONCE", 2000)
    rng = np.random.default_rng(3)
    weights = rng.random((60, 45)) * (
        rng.random((60, 45)) < np.linspace(0.02, 0.6, 60)[:, None]
    )
    query_term_mask = rng.random((200, 70)) < rng.random((200, 1)) * 0.6
    terms, entries = weights.nonzero()
    index = block_max.BlockMaxIndex(
        terms.astype(np.uint64), entries, weights[terms, entries]
    )
    query_ids, query_terms = np.tile(query_term_mask.nonzero(), 2)
    hits = index.search(
        query_ids, index.term_numbers(query_terms.astype(np.uint64)), threshold
    )
    scores = query_term_mask[:, :60] @ weights
    assert sorted(hits) == [
        (q, e, pytest.approx(scores[q, e])) for q, e in np.argwhere(scores >= threshold)
    ]


def test_flags_only_sample_documents_containing_a_full_item(spark, sample_dir):
    items = [
        " ".join(text.split())
        for (text,) in support.read_rows(sample_dir, "benchmark", "text")
    ]
    texts = {
        i: " ".join(text.split())
        for i, text in support.read_rows(sample_dir, "documents", "doc_id", "text")
    }
    rows = queries.benchmark_leaks(spark, sample_dir).collect()
    assert {row.doc_id: row.contaminated for row in rows} == {
        i: any(x in t for x in items) for i, t in texts.items()
    }


def test_bm25_scores_are_normalized_by_item_self_score(spark):
    items = ["a a b c d", "a e f", "g h"]
    term_counts = Counter(items[0].split())
    weights = {
        term: math.log(1 + (3.5 - doc_freq) / (doc_freq + 0.5))
        * term_counts[term]
        * 2.2
        / (term_counts[term] + 1.2 * (0.25 + 0.75 * 1.5))
        for term, doc_freq in {"a": 2, "b": 1, "c": 1, "d": 1}.items()
    }
    items_df = spark.createDataFrame(
        [(item_id, text, None) for item_id, text in enumerate(items)], ITEMS_SCHEMA
    )
    (match,) = (
        flag_contaminated(support.documents(spark, ["a b c x"]), items_df)
        .first()
        .matches
    )
    assert tuple(match) == (
        True,
        pytest.approx(1 - weights["d"] / sum(weights.values())),
        0.6,
        1.0,
        0,
    )


@pytest.mark.parametrize("max_index_terms", [10**6, 400])
def test_retrieves_and_verifies_injected_items_at_any_offset(spark, max_index_terms):
    question = support.generate_text(1, 40)
    answer = "Blue whale"
    essay = support.generate_text(2, 500)
    items = [
        (0, question, answer),
        (1, essay, None),
        *((n, support.generate_text(n + 10, 20), "yes") for n in range(2, 20)),
    ]
    texts = [
        f"{support.generate_text(offset, offset, 9)} {question} {answer} {support.generate_text(offset, 70, 9)}"
        for offset in range(1, 141, 7)
    ]
    texts += [
        f"{question.upper().replace(' ', ' -- ')}\nAnswer: BLUE, whale!",
        f"{support.replace_random_words(question, 1, 3)} {answer}",
        f"{support.generate_text(3, 100_000, 9)} {essay}",
        f"{question} Grey whale",
        f"{' '.join(reversed(question.split()))} {answer}",
        f"{question} {support.generate_text(4, 900, 9)} {answer}",
    ]
    config = LeakSearchConfig(max_index_terms=max_index_terms)
    result_df = flag_contaminated(
        support.documents(spark, texts),
        spark.createDataFrame(items, ITEMS_SCHEMA),
        config,
    )
    assert collect_leaked_item_ids(result_df) == {
        **{doc_id: [0] for doc_id in range(22)},
        22: [1],
    }
    assert result_df.filter("size(matches) = 1").count() == len(texts)


def test_flags_excerpts_from_any_part_of_a_continuation(spark):
    item_texts = [
        support.generate_text(seed, size) for seed, size in enumerate((59, 500, 20))
    ]
    medium, long, short = (text.split() for text in item_texts)
    leaked_excerpts = [
        (0, medium[:44]),
        (0, medium[-40:]),
        (0, medium[:20]),
        (1, long[54:74]),
        (1, long[-20:]),
        (2, short[:14]),
    ]
    clean_excerpts = [medium[:19], short[:10], medium[::-1], medium[-10:] + long[:10]]
    excerpts = [
        " ".join(words)
        for words in [words for _, words in leaked_excerpts] + clean_excerpts
    ]
    texts = [
        f"{support.generate_text(7, 120, 9)} {excerpt} {support.generate_text(8, 70, 9)}"
        for excerpt in excerpts
    ]
    docs = support.documents(
        spark, [*texts, None, " ".join(medium[:10]), " ".join(medium[10:20])], 1
    )
    items_df = as_continuations(
        support.documents(spark, item_texts).toDF("item_id", "text")
    )
    result_df = flag_contaminated(docs, items_df)
    assert collect_leaked_item_ids(result_df) == {
        doc_id: [item_id] for doc_id, (item_id, _) in enumerate(leaked_excerpts)
    }
    assert result_df.filter("doc_id = 2").first().matches[0].score == pytest.approx(
        20 / 59, abs=0.02
    )


def test_edge_case_documents_and_items(spark):
    question = support.generate_text(1, 12)
    items_df = spark.createDataFrame(
        [(None, question, "")] * 2 + [(2, None, None), (3, "?", "!")], ITEMS_SCHEMA
    )
    pairs = [
        (None, question),
        (None, "clean"),
        (1, None),
        (2, ""),
        (3, question),
        (3, question),
        (3, "clean"),
    ]
    docs = support.with_colliding_columns(support.documents(spark, pairs))
    result_df = flag_contaminated(docs, items_df)
    assert Counter(
        (row.doc_id, row.text, row.contaminated, len(row.matches))
        for row in result_df.collect()
    ) == Counter(
        (doc_id, text, text == question, int(text == question))
        for doc_id, text in pairs
    )
    support.assert_columns_preserved(result_df, ["contaminated", "matches"])
    clean_df = drop_contaminated(docs, items_df)
    assert clean_df.columns == docs.columns and clean_df.count() == 4


def test_empty_documents_or_items(spark):
    items_df = spark.createDataFrame([(1, "a b c", "d")], ITEMS_SCHEMA)
    assert flag_contaminated(support.documents(spark, []), items_df).collect() == []
    assert (
        drop_contaminated(
            support.documents(spark, ["a b c d"]), items_df.limit(0)
        ).count()
        == 1
    )
