"""Test that results are unchanged when shuffle files are lost and stages are recomputed."""

import pytest

from tests.llm import support
from tests.support import losing_shuffle_files, rows_of
from tripledger.llm.decontamination import as_continuations, drop_contaminated
from tripledger.llm.jaccard_join import jaccard_join
from tripledger.llm.packing import pack_documents
from tripledger.llm.sharding import assign_shards
from tripledger.llm.substring_dedup import remove_repeated_spans

# Ten synthetic texts, each with an exact duplicate, two near duplicates and a more heavily edited copy.
TEXTS = [
    support.replace_random_words(
        support.generate_text(seed, 200 + seed), seed, num_edits
    )
    for seed in range(10)
    for num_edits in (0, 0, 1, 3, 9)
]


@pytest.fixture
def docs(spark):
    return support.documents(spark, TEXTS)


def test_near_duplicate_classes(spark, docs):
    with losing_shuffle_files(spark):
        actual = {
            row.doc_id: (row.class_id, row.n_links)
            for row in jaccard_join(docs).collect()
        }
    assert actual == support.reference_jaccard_join(enumerate(TEXTS))


def test_substring_dedup(spark, docs):
    with losing_shuffle_files(spark):
        actual = {
            row.doc_id: support.split_words(row.kept_text)
            for row in remove_repeated_spans(docs).collect()
        }
    assert actual == support.reference_substring_dedup(enumerate(TEXTS))


def test_decontamination(spark, docs):
    items_df = as_continuations(
        support.documents(spark, TEXTS[:1]).toDF("item_id", "text")
    )
    with losing_shuffle_files(spark):
        actual = rows_of(drop_contaminated(docs, items_df), "doc_id")
    assert actual == [(doc_id,) for doc_id in range(5, len(TEXTS))]


@pytest.mark.parametrize(("place", "size"), [(assign_shards, 4), (pack_documents, 512)])
def test_shard_and_sequence_assignments(spark, docs, place, size):
    with losing_shuffle_files(spark):
        actual = rows_of(place(docs, size))
    assert actual == rows_of(place(docs, size))
