"""Tests that shards are contiguous, balanced by byte size and numbered consecutively."""

import zlib
from collections import Counter

import pytest

from tests.llm import support
from tripledger.llm import queries
from tripledger.llm.sharding import assign_shards, write_shards
from tripledger.session import changed_settings


def expected_shard_assignments(sizes, num_shards):
    offset = 0
    rows_per_shard = Counter()
    assignments = []
    total_size = sum(sizes)
    for size in sizes:
        shard = (2 * offset + size) * num_shards // (2 * total_size)
        assignments.append((shard, rows_per_shard[shard]))
        rows_per_shard[shard] += 1
        offset += size
    return assignments


def test_sample_shards_match_sequential_reference(spark, sample_dir):
    texts = [
        (i, text.encode())
        for i, text in sorted(
            support.read_rows(sample_dir, "documents", "doc_id", "text")
        )
    ]
    sizes = [len(text) + 1 for _, text in texts]
    rows = sorted(queries.balanced_shards(spark, sample_dir).collect())
    assert [tuple(row) for row in rows] == [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes", shard, slot, None)
        for (doc_id, text), (shard, slot) in zip(
            texts, expected_shard_assignments(sizes, 16), strict=True
        )
    ]
    for shard in range(16):
        assert abs(
            sum(row.size for row in rows if row.shard == shard) - sum(sizes) / 16
        ) <= max(sizes)


def test_edge_case_assignments_are_independent_of_partition_count(spark):
    edge_cases = [
        (None, "last"),
        (None, None),
        (-4, ""),
        (1, None),
        (2, "é😀"),
        (9, "same"),
        (9, "same"),
        (10, "x" * 3000),
    ]
    docs = support.documents(
        spark, edge_cases + [(5, support.generate_text(seed, 3)) for seed in range(90)]
    )
    results = []
    for num_partitions in ("1", "11"):
        with changed_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            results.append(assign_shards(docs, 7).orderBy("shard", "slot").collect())
    rows = results[0]
    assert rows == results[1]
    assert [(row.shard, row.slot) for row in rows] == expected_shard_assignments(
        [row.size for row in rows], 7
    )
    assert [row.doc_id for row in rows] == [-4, 1, 2, *[5] * 90, 9, 9, 10, None, None]
    assert [row.size for row in rows[:3]] == [1, 1, 7]


def test_handles_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(support.documents(spark, []), 3).collect() == []
    with pytest.raises(ValueError):
        assign_shards(support.documents(spark, []), 0)


def test_preserves_extra_columns_with_one_shuffle_and_no_python_udfs(spark):
    result = assign_shards(
        support.with_colliding_columns(support.documents(spark, ["a", "b"])), 1
    )
    assert support.get_physical_plan(result).count(
        "Exchange"
    ) == 1 and "Python" not in support.get_physical_plan(result)
    support.assert_columns_preserved(result, ["size", "shard", "slot"])


def test_write_shards_partitions_output_by_shard(spark, tmp_path):
    write_shards(
        support.documents(spark, ["aa", "bb", "cc", "dd"]), 2, str(tmp_path / "shards")
    )
    assert sorted(
        row.text
        for row in spark.read.parquet(str(tmp_path / "shards/shard=1")).collect()
    ) == ["cc", "dd"]
