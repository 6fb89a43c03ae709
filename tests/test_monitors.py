"""Tests that streaming monitors produce correct results regardless of batch boundaries and restarts."""

import time
from concurrent.futures import ThreadPoolExecutor
from random import Random

import pytest

from tests import fleet
from tests.support import (
    add_file,
    assert_matches_sql,
    timestamp_at,
    make_dataframe,
    incoming,
    job,
    leg,
    line,
    rows_of,
    unreadable,
    write_tables,
)
from tripledger.ingest.batch import load_only
from tripledger.ingest.repairs import apply_corrections
from tripledger.ingest.retention import compact
from tripledger.sources.warehouse import Warehouse
from tripledger.streaming import monitors, monitors_sql

MONITOR_NAMES = [
    name.lower() for name in vars(monitors_sql) if name.startswith("STREAM_")
]


@pytest.mark.usefixtures("as_if_long_history")
@pytest.mark.parametrize("name", MONITOR_NAMES)
def test_out_of_order_input_with_replay_matches_batch_result(spark, tmp_path, name):
    tables = fleet.generate_edge_case_tables(seed=11, num_jobs=100, num_lines=400)
    for rows in tables.values():
        Random(0).shuffle(rows)
    input_dir = tmp_path / "growing"
    output_dir = tmp_path / "output"

    for batch_index in range(2):
        for table, rows in tables.items():
            add_file(input_dir, table, rows[batch_index::2])
        result = getattr(monitors, name)(spark, str(input_dir), str(output_dir))
        if batch_index == 0:
            # Simulate a crash after the batch is written but before Spark commits it to the checkpoint.
            next(output_dir.rglob("_checkpoint/commits")).rename(
                tmp_path / "commits never made"
            )

    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    assert_matches_sql(
        result,
        getattr(monitors_sql, name.upper()),
        write_tables(tmp_path / "whole", **tables),
    )


def test_alert_is_rewritten_only_for_higher_speed(spark, tmp_path):
    def run_and_count_rows(end_minute: float) -> int:
        add_file(
            tmp_path,
            "incoming_lines",
            incoming(line(end_time=timestamp_at(end_minute).isoformat())),
        )
        alerts = monitors.stream_speeding_alerts(
            spark, str(tmp_path), str(tmp_path / "alerts")
        )
        assert rows_of(alerts, "job_id", "end_leg_id") == [("j", 999)]
        return spark.read.parquet(f"{tmp_path}/alerts/speeding_alerts").count()

    assert [run_and_count_rows(end_minute) for end_minute in (60, 60, 65, 600, 55)] == [
        1,
        1,
        1,
        1,
        2,
    ]


def test_monitor_processes_new_loads_without_double_counting_after_compaction(
    spark, tmp_path
):
    def run_and_count_stops() -> int:
        result = monitors.stream_driver_work_time(
            spark, warehouse.table_dir, str(tmp_path / "monitor")
        )
        return result.first().num_stops

    warehouse = Warehouse(
        spark, write_tables(tmp_path / "tables", jobs=[job("a")], legs=[leg("a", 1)])
    )
    assert run_and_count_stops() == 1
    load_only(
        make_dataframe(spark, "incoming_lines", incoming(line("b", num_legs=2))),
        warehouse,
        "first",
    )
    assert run_and_count_stops() == 3
    compact(warehouse)
    assert run_and_count_stops() == 3


def test_running_monitor_reflects_corrections_in_warehouse_with_history(
    spark, tmp_path
):
    history_dir = write_tables(
        tmp_path / "history", jobs=[job("a"), job("b")], legs=[leg("a", 1), leg("b", 1)]
    )
    warehouse = Warehouse.continuing(spark, history_dir, f"{tmp_path}/tables")
    output_dir = tmp_path / "monitor"
    apply_corrections(
        make_dataframe(spark, "incoming_lines", incoming(line("a", num_legs=5))),
        warehouse,
    )

    def wait_for_generations(count: int) -> None:
        while (
            len(list(output_dir.glob("*/*/_checkpoint/commits/0"))) < count
            and not future.done()
        ):
            time.sleep(0.1)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            monitors.stream_hourly_stops,
            spark,
            warehouse.table_dir,
            str(output_dir),
            "1 second",
        )
        try:
            wait_for_generations(1)
            apply_corrections(
                make_dataframe(
                    spark, "incoming_lines", incoming(line("a", num_legs=2))
                ),
                warehouse,
            )
            wait_for_generations(2)
        finally:
            for query in spark.streams.active:
                query.stop()
    assert rows_of(future.result(), "hour", "num_legs") == [
        (timestamp_at(0), 2),
        (timestamp_at(60), 1),
    ]


@pytest.mark.usefixtures("as_if_many_batches")
def test_work_time_monitor_does_not_reread_old_batches(spark, tmp_path):
    def run_and_count_stops(batch_index: int) -> int:
        add_file(tmp_path, "jobs", [job(str(batch_index))])
        add_file(
            tmp_path, "legs", [leg("0", batch_index + 1), leg("3", batch_index + 1)]
        )
        return (
            monitors.stream_driver_work_time(
                spark, str(tmp_path), f"{tmp_path}/monitor"
            )
            .first()
            .num_stops
        )

    assert [run_and_count_stops(batch_index) for batch_index in range(3)] == [1, 2, 3]
    old_files = [
        *tmp_path.rglob("_drivers/parts/*-[01]/*.parquet"),
        *tmp_path.rglob("_waiting/batch=[01]/*.parquet"),
    ]
    with unreadable(old_files):
        assert run_and_count_stops(3) == 8
