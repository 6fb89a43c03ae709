"""Tests for the physical plan properties that determine performance at scale."""

import re
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from tests.support import (
    assert_matches_sql,
    measure_shuffle_bytes,
    make_dataframe,
    incoming,
    line,
    get_physical_plan,
    rows_of,
    write_tables,
)
from tripledger.ingest.batch import load_only
from tripledger.ingest.repairs import apply_corrections
from tripledger.operators.segments import build_segments
from tripledger.operators.trips import (
    validate_for_loading,
    to_leg_rows,
    prefilter_stored_tables,
    deduplicate_jobs,
)
from tripledger.plans import classic, drivers, lines, speed, speed_sql, upkeep
from tripledger.session import changed_settings
from tripledger.sources.incoming import (
    get_file_partition_conf,
    list_trip_files,
    read_incoming_lines,
    read_lines,
)
from tripledger.sources.scratch import get_scratch_root
from tripledger.sources.warehouse import Warehouse, read_jobs, read_trips

pytestmark = pytest.mark.usefixtures("as_if_large")


def test_speed_ranking_scans_and_shuffles_each_table_once(spark, sample_dir):
    plan = get_physical_plan(classic.speed_best10(spark, sample_dir))
    assert plan.count("FileScan") == 2
    assert re.findall(r"Exchange hashpartitioning\(([a-z_]+)", plan) == [
        "driver_id",
        "job_id",
        "job_id",
    ]
    assert "partial_sum" in plan and "TakeOrderedAndProject" in plan


def test_lookback_query_uses_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_physical_plan(classic.peak_hours_7d(spark, sample_dir))
    assert "GreaterThanOrEqual(arrive_time,2024-04-24T00:00)" in plan
    assert "ReadSchema: struct<arrive_time:timestamp_ntz>" in plan


def iter_maintenance_states(spark, data_dir):
    """Yield the state name initially, then after a load (which also backfills legs), a correction and a compaction."""
    warehouse = Warehouse(spark, data_dir)
    yield "stored"
    incomplete_job_id = (
        warehouse.jobs.read()
        .join(warehouse.legs.read(), "job_id", "left_anti")
        .first()
        .job_id
    )
    load_only(
        make_dataframe(
            spark, "incoming_lines", incoming(line("loaded"), line(incomplete_job_id))
        ),
        warehouse,
        "first",
    )
    yield "loaded"
    apply_corrections(
        make_dataframe(
            spark, "incoming_lines", incoming(line(incomplete_job_id, num_legs=3))
        ),
        warehouse,
    )
    yield "corrected"
    upkeep.compact_trip_tables(spark, data_dir, data_dir)
    yield "compacted"


def test_lookback_query_prunes_partitions_after_each_maintenance_step(
    spark, awkward_dir, tmp_path
):
    upkeep.store_by_day(spark, awkward_dir, str(tmp_path))
    for _ in iter_maintenance_states(spark, str(tmp_path)):
        plan = get_physical_plan(classic.jobs_per_day_7d(spark, str(tmp_path)))
        assert re.search(r"PartitionFilters: \[[^\]]*sdate#\d+ >= 2024-04-24", plan)


def test_tables_bucketed_by_job_produce_same_segments_without_shuffle(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path / "by job")
    upkeep.store_by_job(spark, awkward_dir, output_dir, num_buckets=5)
    segments = speed.trip_segments(spark, output_dir)
    assert "Exchange" not in get_physical_plan(segments)
    assert_matches_sql(segments, speed_sql.TRIP_SEGMENTS, awkward_dir)
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_only_rows_added_since_last_compaction_are_repartitioned_into_buckets(
    spark, awkward_dir, tmp_path
):
    upkeep.store_by_job(spark, awkward_dir, str(tmp_path), num_buckets=5)
    for state in iter_maintenance_states(spark, str(tmp_path)):
        tables = read_trips(spark, str(tmp_path))
        shuffles = re.findall(
            r"Exchange hashpartitioning\(.*\), ([A-Z_]+)",
            get_physical_plan(build_segments(*tables)),
        )
        if state != "corrected":
            assert shuffles == ["REPARTITION_BY_NUM"] * (2 if state == "loaded" else 0)
        unbucketed = (spark.createDataFrame(df.toArrow(), df.schema) for df in tables)
        assert rows_of(build_segments(*tables)) == rows_of(build_segments(*unbucketed))
        with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "5k"}):
            assert "ENSURE_REQUIREMENTS" not in get_physical_plan(
                build_segments(*tables)
            )


@pytest.mark.parametrize(("id_length", "is_broadcast"), [(10, True), (100_000, False)])
def test_prefilter_broadcasts_batch_ids_only_if_measured_size_fits(
    spark, id_length, is_broadcast
):
    history = spark.range(10**12).selectExpr("STRING(id) AS job_id")
    batch = spark.range(1000).selectExpr(f"lpad(id, {id_length}, 'x') AS job_id")
    assert (
        "BroadcastHashJoin"
        in get_physical_plan(*prefilter_stored_tables(batch, history))
    ) == is_broadcast


def test_large_file_among_small_files_is_split_across_tasks(spark, tmp_path):
    (tmp_path / "bulk.txt").write_text(f"{'x' * 999}\n" * 3000)
    for i in range(32):
        (tmp_path / f"{i}.txt").write_text("x\n")
    with changed_settings(spark, get_file_partition_conf(spark)):
        lines_df = read_lines(
            spark, list_trip_files(spark, str(tmp_path)), f"{tmp_path}/work"
        )
        file_partitions = (
            lines_df.selectExpr("file_name", "spark_partition_id()")
            .distinct()
            .collect()
        )
    assert sum(row.file_name == "bulk.txt" for row in file_partitions) > 1


@pytest.mark.parametrize("query", [lines.batch_duplicates])
def test_raw_lines_are_shuffled_only_for_duplicate_jobs(
    spark, tmp_path, as_if_long_history, query
):
    # Pad with random spaces and tabs so the lines are long and compress poorly.
    rng = Random(0)
    raw_lines = [
        line(str(i % 399)) + "".join(rng.choices(" \t", k=5000)) for i in range(400)
    ]
    data_dir = write_tables(tmp_path, incoming_lines=incoming(*raw_lines))
    baseline_bytes = measure_shuffle_bytes(
        spark, read_incoming_lines(spark, data_dir).collect
    )
    assert (
        measure_shuffle_bytes(spark, lambda: query(spark, data_dir).collect())
        < 1.1 * baseline_bytes
    )


def test_median_report_leaves_at_most_one_scratch_row_per_driver(spark, sample_dir):
    scratch_root = Path(get_scratch_root(spark))
    paths_before = set(scratch_root.rglob("*.parquet"))
    speed.median_speed_leaders(spark, sample_dir).collect()
    num_rows = sum(
        pq.read_metadata(path).num_rows
        for path in set(scratch_root.rglob("*.parquet")) - paths_before
    )
    assert (
        num_rows <= read_jobs(spark, sample_dir).select("driver_id").distinct().count()
    )


def test_lines_are_parsed_once_without_shuffle_despite_downstream_filters(
    spark, sample_dir
):
    lines_df = spark.read.parquet(f"{sample_dir}/incoming_lines.parquet")
    plan = get_physical_plan(
        to_leg_rows(
            validate_for_loading(lines_df).filter("is_loadable AND driver_id != ''")
        )
    )
    assert plan.count("parseJson") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_job_deduplication_uses_partial_aggregation_before_shuffle(spark, sample_dir):
    lines_df = spark.read.parquet(f"{sample_dir}/incoming_lines.parquet")
    plan = get_physical_plan(deduplicate_jobs(validate_for_loading(lines_df)))
    assert plan.index("partial_min") > plan.index("Exchange")


@pytest.mark.parametrize(
    "leaders", [speed.daily_speed_leaders, drivers.daily_work_time_leaders]
)
def test_daily_leaders_apply_window_group_limit_before_shuffle(
    spark, sample_dir, leaders
):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_physical_plan(leaders(spark, sample_dir)),
    )
