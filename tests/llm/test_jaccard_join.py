"""Test near-duplicate classes and link counts against exact pairwise Jaccard similarity."""

import pyarrow as pa
import pytest

from tests.llm import support
from tripledger.llm import chosen_path, components, exact_links, queries, shingles
from tripledger.llm.chosen_path import ChosenPathSearch
from tripledger.llm.jaccard_join import drop_near_duplicates, jaccard_join


def collect_classes_and_links(result_df):
    return {row.doc_id: (row.class_id, row.n_links) for row in result_df.collect()}


def generate_overlapping_texts():
    """Generate copies of varying similarity, a chain of overlapping texts, and pairs that all share one passage."""
    base_text = support.generate_text(1, 300)
    chain_words = support.generate_text(2, 500).split()
    passage = support.generate_text(3, 70)
    texts = [
        support.replace_random_words(base_text, seed, seed % 9) for seed in range(90)
    ]
    texts += [" ".join(chain_words[start : start + 200]) for start in range(0, 300, 15)]
    return texts + [
        f"{passage} {support.generate_text(100 + seed // 2, 25)} end{seed}"
        for seed in range(120)
    ]


def generate_pair_with_distractors(seed, num_distractors):
    """Generate a pair at the similarity threshold sharing only one passage, which also forms half of each distractor."""
    passage = support.generate_text(seed, 44)
    suffix_lengths = [5, 5] + [40] * num_distractors
    return [
        f"{passage} {support.generate_text(f'{seed} {index}', length)}"
        for index, length in enumerate(suffix_lengths)
    ]


def test_sample_documents_match_reference(spark, sample_dir):
    expected = support.reference_jaccard_join(
        support.read_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert (
        collect_classes_and_links(queries.near_duplicate_classes(spark, sample_dir))
        == expected
    )


@pytest.mark.parametrize("by_shuffles", [False, True])
def test_overlapping_texts_match_reference_with_small_buckets(
    spark, monkeypatch, by_shuffles
):
    monkeypatch.setattr(exact_links, "_MAX_BLOCK_SETS", 24)
    if by_shuffles:
        monkeypatch.setattr(chosen_path, "MAX_SETS_PER_TASK", 24)
        monkeypatch.setattr(components, "MAX_BRIDGES_PER_TASK", 0)
    texts = generate_overlapping_texts()
    runs = []
    original_run = ChosenPathSearch._run
    monkeypatch.setattr(
        ChosenPathSearch,
        "_run",
        lambda *args: runs.append(args[2]) or original_run(*args),
    )
    result_df = jaccard_join(support.documents(spark, texts), max_bucket=24)
    assert collect_classes_and_links(result_df) == support.reference_jaccard_join(
        enumerate(texts)
    )
    assert (len(runs) > 1) == by_shuffles


def test_drop_near_duplicates_keeps_one_document_per_class(spark):
    texts = generate_overlapping_texts()
    deduplicated_rows = drop_near_duplicates(support.documents(spark, texts)).collect()
    class_ids = {
        class_id
        for class_id, _ in support.reference_jaccard_join(enumerate(texts)).values()
    }
    assert sorted(row.doc_id for row in deduplicated_rows) == sorted(class_ids)


def test_meets_recall_at_threshold_without_false_positives(spark):
    texts = []
    for seed in range(600):
        words = support.generate_text(seed, 104).split()
        texts += [" ".join(words), " ".join(words[: 84 - seed % 2])]
    links = collect_classes_and_links(
        jaccard_join(support.documents(spark, texts), recall=0.99)
    )
    assert sum(links[doc_id][1] for doc_id in range(0, 1200, 4)) >= 0.99 * 300
    assert not any(links[doc_id][1] for doc_id in range(2, 1200, 4))


def test_in_task_search_finds_pairs_sharing_only_a_common_passage(tmp_path):
    sketches = shingles.sketch_texts(
        pa.array(generate_pair_with_distractors(1, 1000)), 5
    ).field("sketch")
    members = pa.StructArray.from_arrays(
        [pa.array(range(len(sketches))), sketches], ["node", "sketch"]
    )
    members = pa.ListArray.from_arrays([0, len(members)], members)
    search = ChosenPathSearch(0.8, 0.999, 4, str(tmp_path))._in_task
    num_hits = 0
    for bucket in range(40):
        labels = search.label(
            pa.record_batch({"bucket": [bucket], "members": members})
        ).to_pylist()
        num_hits += any((row["node"], row["label"]) == (1, 0) for row in labels)
    assert num_hits >= 0.9 * 40


def test_retains_common_passage_sets_across_runs_and_finds_their_pairs(
    spark, monkeypatch
):
    monkeypatch.setattr(chosen_path, "MAX_SETS_PER_TASK", 24)
    texts = [
        text for seed in range(8) for text in generate_pair_with_distractors(seed, 80)
    ]
    input_counts = []
    original_run = ChosenPathSearch._run
    monkeypatch.setattr(
        ChosenPathSearch,
        "_run",
        lambda *args: input_counts.append(args[1].count()) or original_run(*args),
    )
    assert collect_classes_and_links(
        jaccard_join(support.documents(spark, texts))
    ) == support.reference_jaccard_join(enumerate(texts))
    assert len(input_counts) > 1 and input_counts[1] == input_counts[-1] >= 0.9 * len(
        texts
    )


def test_edge_case_documents(spark):
    long_text = support.generate_text(4, 150_000)
    pairs = [
        (1, None),
        (2, None),
        (3, " "),
        (4, "so short"),
        (None, "so\nshort"),
        (5, "so short too"),
    ]
    pairs += [
        (6, "twice"),
        (6, "twice"),
        (7, long_text),
        (8, support.replace_random_words(long_text, 1, 2500)),
    ]
    docs = support.with_colliding_columns(support.documents(spark, pairs))
    assert [
        tuple(row)
        for row in jaccard_join(docs).orderBy("doc_id", "is_duplicate").collect()
    ] == [
        (None, 4, 1, 2, True),
        *((doc_id, doc_id, 0, 1, False) for doc_id in (1, 2, 3)),
        (4, 4, 1, 2, False),
        (5, 5, 0, 1, False),
        (6, 6, 1, 2, False),
        (6, 6, 1, 2, True),
        (7, 7, 1, 2, False),
        (8, 7, 1, 2, True),
    ]
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and sorted(
        row.doc_id for row in deduplicated_df.collect()
    ) == [1, 2, 3, 4, 5, 6, 7]
    support.assert_columns_preserved(deduplicated_df, [])


def test_empty_input_and_invalid_recall(spark):
    assert jaccard_join(support.documents(spark, []), threshold=1).collect() == []
    with pytest.raises(ValueError):
        jaccard_join(support.documents(spark, []), recall=1)
