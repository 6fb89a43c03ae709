"""Tests for tables, keyed tables and scratch space."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import add_file, make_dataframe, job, rows_of
from tripledger.schemas import JOBS_SCHEMA
from tripledger.sources import files, scratch
from tripledger.sources.tables import KeyedTable
from tripledger.sources.warehouse import Warehouse, read_jobs
from tripledger.streaming.monitors import stream_driver_last_position


def test_table_reads_only_history_and_committed_batches(spark, tmp_path):
    root = tmp_path / "odd [name]*"
    add_file(root, "jobs", [job("plain")])
    table = Warehouse(spark, str(root)).jobs
    table.append(make_dataframe(spark, "jobs", [job("complete")]), "one")
    table.append(make_dataframe(spark, "jobs", [job("same name")]), "one")
    with files.publishing(spark, table.location, "batch=two") as staging_dir:
        make_dataframe(spark, "jobs", [job("unfinished")]).write.parquet(staging_dir)
        assert rows_of(table.read(), "job_id") == [("complete",), ("plain",)]
        assert rows_of(table.read(without="one"), "job_id") == [("plain",)]
        assert table.read_batch("two").isEmpty()
        assert rows_of(stream_driver_last_position(spark, str(root)), "num_jobs") == [
            (2,)
        ]
    assert rows_of(table.read_batch("two"), "job_id") == [("unfinished",)]


def test_conflicting_publish_fails_and_removes_staging_files(spark, tmp_path):
    with pytest.raises(OSError, match="another job"), files.publishing(
        spark, str(tmp_path), "name"
    ) as staging_dir:
        spark.range(1).write.parquet(staging_dir)
        (tmp_path / "name").mkdir()
    assert list(tmp_path.rglob("*")) == [tmp_path / "name"]


def test_keyed_table_keeps_latest_row_per_key_across_snapshots(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), JOBS_SCHEMA, ["job_id"], snapshot_every=2)
    for version in range(5):
        table.update(
            make_dataframe(
                spark, "jobs", [job("changing", str(version)), job(str(version))]
            ),
            version,
        )
    table.update(make_dataframe(spark, "jobs", [job("changing", "replayed")]), 4)
    assert rows_of(table.read(), "job_id", "driver_id") == [
        *((str(k), "d") for k in range(5)),
        ("changing", "4"),
    ]
    assert len({Path(file).parent for file in table.read().inputFiles()}) <= 2


def test_read_jobs_raises_for_directory_without_tables(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_jobs(spark, str(tmp_path))


def test_scratch_space_uses_configured_checkpoint_dir(spark):
    materialized_df = scratch.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialized_df.inputFiles()
    )


def test_get_scratch_root_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_root(SimpleNamespace(conf={}, sparkContext=spark_context))
