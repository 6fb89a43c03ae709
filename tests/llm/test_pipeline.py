"""Test the corpus pipeline stage by stage and end to end."""

import numpy as np
import pytest

import corpus_pipeline
from tests.llm import support
from tripledger.llm.tables import stage_to_storage

ITEM = support.generate_text(100, 30)
PASSAGE = support.generate_text(101, 60)
FIRST, SECOND, THIRD, LONG = (
    support.generate_text(seed, size)
    for seed, size in enumerate((300, 200, 200, 40_000))
)


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    pairs = [
        (0, FIRST.replace(" ", " | ")),
        (1, f"Home | Shop | Help\n{FIRST}"),
        (2, FIRST),
        (3, support.replace_random_words(FIRST, 1, 3)),
        (4, f"{SECOND} {PASSAGE}"),
        (5, f"{PASSAGE} {THIRD}"),
        (6, PASSAGE),
        (7, f"{support.generate_text(7, 99)} {ITEM}"),
        (8, None),
        (9, ""),
        *[(None, LONG)] * 2,
    ]
    docs = support.documents(spark, pairs).selectExpr(
        "*", "BIGINT(length(text)) AS n_chars", "STRING(NULL) AS lang"
    )
    support.with_colliding_columns(docs).write.parquet(
        str(data_dir / "documents.parquet")
    )
    items_df = spark.createDataFrame(
        [(0, ITEM), (1, None), (None, "")], "item_id long, text string"
    )
    items_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_each_filter_stage_drops_expected_rows_and_preserves_schema(spark, corpus_dir):
    docs = input_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    doc_ids_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage_to_storage(stage(spark, docs, corpus_dir))
        rows = docs.orderBy("doc_id").collect()
        assert docs.dtypes == input_df.dtypes and all(
            row.n_chars == len(row.text) for row in rows
        )
        support.assert_columns_preserved(docs, [])
        doc_ids_by_stage.append([row.doc_id for row in rows])
    assert doc_ids_by_stage == [
        [None, None, 1, 2, 3, 4, 5, 6, 7],
        [None, 1, 4, 5, 6, 7],
        [None, 1, 4, 5, 7],
        [None, 1, 4, 5],
    ]
    assert [row.text for row in rows] == [LONG, FIRST, f"{SECOND} {PASSAGE}", THIRD]


def test_pipeline_packs_remaining_documents(spark, corpus_dir):
    rows = corpus_pipeline.run(spark, corpus_dir).orderBy("doc_id", "piece").collect()
    remaining_texts = (LONG, FIRST, f"{SECOND} {PASSAGE}", THIRD)
    expected = [
        token for text in remaining_texts for token in (*support.token_ids(text), 0)
    ]
    assert np.frombuffer(b"".join(row.ids for row in rows), "<u4").tolist() == expected


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_empty_input(spark, corpus_dir, name, apply):
    assert apply(
        spark,
        spark.read.parquet(f"{corpus_dir}/documents.parquet").limit(0),
        corpus_dir,
    ).isEmpty()
