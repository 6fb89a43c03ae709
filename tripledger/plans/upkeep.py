"""Table maintenance: recovery, upserts, incremental aggregates and read-optimised layouts.

As in ``tripledger.plans.loads``, each job reads ``data_dir`` and writes to ``output_dir``, or to a scratch
directory if none is given.
"""

from dataclasses import replace
from datetime import date, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from tripledger.concurrency import run_concurrently
from tripledger.defaults import MONTH_DAYS, REPORT_DAY
from tripledger.ingest.batch import load_only, new_batch_name
from tripledger.ingest.database import copy_database
from tripledger.ingest.repairs import (
    apply_corrections,
    backfill,
    recover_rejected,
    reload_repaired,
)
from tripledger.ingest.retention import compact, expire
from tripledger.ingest.totals import refresh_totals
from tripledger.operators.audits import count_table_rows
from tripledger.operators.trips import ARRIVAL_ORDER, with_leg_count
from tripledger.operators.validation import Rules
from tripledger.sources import files, scratch
from tripledger.sources.buckets import write_bucketed_by_job
from tripledger.sources.database import Database
from tripledger.sources.incoming import read_incoming_lines, repartition_for_parsing
from tripledger.sources.layouts import DAY_COLUMN, DAY_SOURCE_COLUMNS, write_by_day
from tripledger.sources.tables import PARQUET_SUFFIX
from tripledger.sources.warehouse import Warehouse, read_existing, read_trips

_LEGS_PER_BUCKET = 5_000_000


def backfill_from_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Recover from aborted loads by backfilling trips that are in the good archive but missing from jobs or legs."""
    archived_lines = read_existing(Warehouse(spark, data_dir, archive_dir).good_archive)
    return backfill(
        repartition_for_parsing(archived_lines),
        Warehouse.continuing(spark, data_dir, output_dir),
    )


def upsert_corrected_trips(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming corrections into the trip tables, and return every job with the action applied to it."""
    warehouse = Warehouse.continuing(spark, data_dir, output_dir)
    actions = apply_corrections(read_incoming_lines(spark, data_dir), warehouse)
    jobs = with_leg_count(*(table.read() for table in warehouse.trip_tables()))
    return jobs.join(actions, "job_id", "left").fillna("untouched", ["action"])


def reload_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the incoming trips, then repair and reload the lines that were quarantined for formatting errors.

    Returns one row per bad or unloadable line; ``outcome`` is ``unrepairable``, ``duplicate``, ``known`` or ``loaded``.
    """
    warehouse = Warehouse.continuing(spark, data_dir, output_dir)
    batch = new_batch_name()
    load_only(
        read_incoming_lines(spark, data_dir), warehouse, batch, quarantine_bad=True
    )
    quarantined_lines = warehouse.quarantine.read_batch(batch).filter(
        "reason != 'duplicate'"
    )
    return reload_repaired(repartition_for_parsing(quarantined_lines), warehouse).drop(
        *ARRIVAL_ORDER
    )


def recover_refused_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
    rules: Rules = Rules.STANDARD,
) -> DataFrame:
    """Load the trips that earlier runs rejected only for formatting errors and that were never resubmitted.

    Applies the same repairs as ``reload_quarantine`` to the whole bad archive. Existing rows are never modified.
    """
    rejected_lines = read_existing(Warehouse(spark, data_dir, archive_dir).bad_archive)
    return recover_rejected(
        repartition_for_parsing(rejected_lines),
        Warehouse.continuing(spark, data_dir, output_dir),
        rules,
    )


def refresh_daily_driver_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the incoming trips and incrementally update the daily totals per driver."""
    warehouse = Warehouse.continuing(spark, data_dir, output_dir)
    refresh_totals(warehouse)
    load_only(read_incoming_lines(spark, data_dir), warehouse, new_batch_name())
    return refresh_totals(warehouse).read()


def store_by_day(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write copies of jobs and legs partitioned by day, and return summary statistics for each partition.

    ``output_dir``, which must not be ``data_dir``, becomes a standalone data directory in which lookback
    reports benefit from partition pruning.
    """
    output_dir = _resolve_output_dir(spark, data_dir, output_dir)

    def write_table(name: str, df: DataFrame) -> DataFrame:
        stored = write_by_day(
            df, DAY_SOURCE_COLUMNS[name], files.join(output_dir, name + PARQUET_SUFFIX)
        )
        return stored.selectExpr(
            f"'{name}' AS table_name",
            DAY_COLUMN,
            "job_id",
            f"{DAY_SOURCE_COLUMNS[name]} AS time",
        )

    jobs, legs = read_trips(spark, data_dir)
    stored_jobs, stored_legs = run_concurrently(
        spark, partial(write_table, "jobs", jobs), partial(write_table, "legs", legs)
    )
    return (
        stored_jobs.unionByName(stored_legs)
        .groupBy("table_name", DAY_COLUMN)
        .agg(
            count("*").alias("num_rows"),
            count_distinct("job_id").alias("num_jobs"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


def store_by_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    num_buckets: int | None = None,
) -> DataFrame:
    """Write copies of jobs and legs identically bucketed by job id, and return their row counts.

    ``output_dir``, which must be new, becomes a data directory in which reports can join the two tables and
    process each trip's legs in order without a shuffle. By default a bucket holds about five million legs.
    """
    output_dir = _resolve_output_dir(spark, data_dir, output_dir)
    jobs, legs = read_trips(spark, data_dir)
    num_buckets = num_buckets or max(
        legs.count() // _LEGS_PER_BUCKET, spark.sparkContext.defaultParallelism
    )
    run_concurrently(
        spark,
        lambda: write_bucketed_by_job(
            jobs, files.join(output_dir, f"jobs{PARQUET_SUFFIX}"), num_buckets
        ),
        lambda: write_bucketed_by_job(
            legs, files.join(output_dir, f"legs{PARQUET_SUFFIX}"), num_buckets
        ),
    )
    return _count_trip_table_rows(spark, output_dir)


def compact_trip_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Compact the small files left by frequent loads and corrections, and return the row counts of jobs and legs.

    Existing partitioning and bucketing are preserved. The archives and other records are compacted as well.
    """
    warehouse = _open_warehouse_with_archives(spark, data_dir, output_dir, archive_dir)
    compact(warehouse)
    return _count_trip_table_rows(spark, warehouse.table_dir)


def expire_old_trips(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    archive_dir: str | None = None,
    today: date = REPORT_DAY,
    days: int = MONTH_DAYS,
) -> DataFrame:
    """Move whole trips and archived lines older than the retention period (``days``) to cold storage.

    This keeps the tables small, and later loads do not reinsert expired trips. Returns the number of rows
    retained and moved per table and day.
    """
    warehouse = _open_warehouse_with_archives(spark, data_dir, output_dir, archive_dir)
    expire(warehouse, today - timedelta(days=days))
    table_dfs = (
        table.read().selectExpr(
            f"'{name}' AS store",
            f"DATE({time_column}) AS sdate",
            f"{is_cold} AS is_cold",
        )
        for name, time_column in DAY_SOURCE_COLUMNS.items()
        for is_cold, table in (
            (False, getattr(warehouse, name)),
            (True, warehouse.cold(name)),
        )
    )
    counts = expr("count_if(NOT is_cold) AS rows_kept"), expr(
        "count_if(is_cold) AS rows_moved"
    )
    return reduce(DataFrame.union, table_dfs).groupBy("store", "sdate").agg(*counts)


def copy_from_database(
    spark: SparkSession, output_dir: str, database: Database | None = None
) -> DataFrame:
    """Copy jobs and legs from a relational database to a data directory for reporting, and return their row counts."""
    copy_database(
        database or Database.from_environment(spark), Warehouse(spark, output_dir)
    )
    return _count_trip_table_rows(spark, output_dir)


def _open_warehouse_with_archives(
    spark: SparkSession, data_dir: str, output_dir: str | None, archive_dir: str | None
) -> Warehouse:
    warehouse = Warehouse.continuing(spark, data_dir, output_dir)
    if archive_dir and warehouse.history_dir:
        raise ValueError(
            "Archives in a folder of their own can only be changed in place; give the data folder twice."
        )
    return replace(warehouse, archive_dir=archive_dir)


def _resolve_output_dir(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> str:
    if output_dir and files.qualify_path(spark, output_dir) == files.qualify_path(
        spark, data_dir
    ):
        raise ValueError("Copies of the tables need a folder of their own.")
    return output_dir or scratch.new_scratch_path(spark)


def _count_trip_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    jobs, legs = read_trips(spark, data_dir)
    return count_table_rows({"jobs": jobs, "legs": legs}, "table_name")
