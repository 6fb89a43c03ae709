"""Keep warehouse reads fast by compacting small files and moving expired rows to cold storage.

Expired rows are written to cold storage first, and only become visible there once the table version that excludes
them is published. After a failure at any point, each row is therefore in exactly one of the two storage tiers.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, to_date

from tripledger.concurrency import run_concurrently
from tripledger.ingest.batch import new_batch_name
from tripledger.sources.scratch import materialize, temp_dir
from tripledger.sources.warehouse import ARCHIVE_TABLES, AUDIT_TABLES, Warehouse


def compact(warehouse: Warehouse) -> None:
    """Compact the trip tables and the audit tables.

    Batches and corrections are merged into a new version of jobs and legs, using those tables' storage layout.
    """

    def compact_trips() -> None:
        state = warehouse.state()
        warehouse.replace_trips(
            *(table.read() for table in warehouse.trip_tables()), based_on=state
        )

    def compact_audit_table(name: str) -> None:
        table = warehouse.records(name)
        if batches := table.batches():
            warehouse.replace_records(name, table.read(), batches)

    run_concurrently(
        warehouse.spark,
        compact_trips,
        *(partial(compact_audit_table, name) for name in AUDIT_TABLES),
    )


def expire(warehouse: Warehouse, cut_off: date) -> None:
    """Move trips whose timestamps all precede ``cut_off``, and lines archived before it, to cold storage."""
    archive_tasks = (
        partial(_expire_lines, warehouse, name, cut_off) for name in ARCHIVE_TABLES
    )
    run_concurrently(
        warehouse.spark, partial(_expire_trips, warehouse, cut_off), *archive_tasks
    )


def _expire_trips(warehouse: Warehouse, cut_off: date) -> None:
    state = warehouse.state()
    cold_batch = new_batch_name()
    jobs, legs = (table.read() for table in warehouse.trip_tables())
    event_times = jobs.selectExpr(
        "job_id", "greatest(start_time, end_time) AS time"
    ).union(legs.selectExpr("job_id", "greatest(arrive_time, leave_time)"))
    last_event_dates = event_times.groupBy("job_id").agg(
        F.max(to_date("time")).alias("last_day")
    )
    with temp_dir(warehouse.spark) as work_dir:
        expired_ids = materialize(
            last_event_dates.filter(col("last_day") < cut_off).select("job_id"),
            work_dir,
        )
        if expired_ids.isEmpty():
            return

        def write_expired(name: str, df: DataFrame) -> None:
            _write_to_cold_storage(
                warehouse,
                name,
                cold_batch,
                df.join(expired_ids, "job_id", "left_semi").select(df.columns),
            )

        run_concurrently(
            warehouse.spark,
            partial(write_expired, "jobs", jobs),
            partial(write_expired, "legs", legs),
        )
        retained = (df.join(expired_ids, "job_id", "left_anti") for df in (jobs, legs))
        warehouse.replace_trips(*retained, based_on=state, cold_lot=cold_batch)


def _expire_lines(warehouse: Warehouse, name: str, cut_off: date) -> None:
    table = warehouse.records(name)
    cold_batch = new_batch_name()
    batches = table.batches()
    df = table.read()
    is_expired = col("run_date") < cut_off
    if not df.filter(is_expired).isEmpty():
        _write_to_cold_storage(warehouse, name, cold_batch, df.filter(is_expired))
        warehouse.replace_records(
            name, df.filter(~is_expired | is_expired.isNull()), batches, cold_batch
        )


def _write_to_cold_storage(
    warehouse: Warehouse, name: str, cold_batch: str, df: DataFrame
) -> None:
    df.write.option("compression", "zstd").parquet(
        warehouse.cold_location(name, cold_batch)
    )
