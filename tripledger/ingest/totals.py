"""Daily totals per driver, updated incrementally from the batches appended to the trip tables."""

import json
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    lit,
    to_date,
    zeroifnull,
)

from tripledger.functions.clock import total_seconds
from tripledger.ingest.job_index import JobIndex
from tripledger.operators.segments import work_seconds
from tripledger.operators.trips import prefilter_stored_tables
from tripledger.schemas import DRIVER_TOTALS_SCHEMA
from tripledger.sources import files
from tripledger.sources.job_log import JobLog
from tripledger.sources.scratch import materialize, temp_dir
from tripledger.sources.tables import KeyedTable
from tripledger.sources.warehouse import Warehouse, WriteConflictError

_KEY_COLUMNS = ("driver_id", "sdate")


class _RefreshCheckpoint(NamedTuple):
    """The state of the trip tables from which a version of the totals was computed."""

    fingerprint: str
    num_corrections: int
    num_parts: int


def daily_driver_totals(jobs: DataFrame, legs: DataFrame) -> DataFrame:
    """Aggregate job count, stop count and work time by driver and job start date."""
    job_totals = legs.groupBy("job_id").agg(
        count("*").alias("stops"), total_seconds(work_seconds()).alias("work")
    )
    return (
        jobs.join(job_totals, "job_id", "left")
        .fillna(0, ["stops", "work"])
        .groupBy("driver_id", to_date("start_time").alias("sdate"))
        .agg(
            count("*").alias("num_jobs"),
            F.sum("stops").alias("num_stops"),
            total_seconds(col("work")).alias("work_seconds"),
        )
    )


def refresh_totals(warehouse: Warehouse) -> KeyedTable:
    """Bring the warehouse's totals up to date with its trip tables, and return them.

    After loads, the refresh is incremental: it reads new rows from the job index instead of the trip tables, and
    rewrites only the affected totals, regardless of trip date. A full refresh runs the first time, after
    corrections, and when the name, size or modification time of any base file (preceding the first batch) changes.
    """
    spark = warehouse.spark
    location = files.join(warehouse.table_dir, "driver_totals")
    totals = KeyedTable(spark, location, DRIVER_TOTALS_SCHEMA, _KEY_COLUMNS)
    state = warehouse.state()
    index = JobIndex(warehouse).refresh()
    checkpoint = _RefreshCheckpoint(
        index.fingerprint, len(index.jobs.corrections), len(index.log.labels())
    )

    last_version = totals.version()
    last_checkpoint = (
        None
        if last_version is None
        else _RefreshCheckpoint(
            *json.loads(
                files.read_text_file(spark, _checkpoint_path(location, last_version))
            )
        )
    )
    if last_checkpoint == checkpoint:
        return totals
    version = 0 if last_version is None else last_version + 1
    files.write_text_file(
        spark, _checkpoint_path(location, version), json.dumps(checkpoint)
    )

    if (
        last_checkpoint is None
        or last_checkpoint._replace(num_parts=checkpoint.num_parts) != checkpoint
    ):
        jobs, legs = index.jobs.read(), index.legs.read()
        if warehouse.state() != state:
            raise WriteConflictError(warehouse.table_dir)
        totals.replace(daily_driver_totals(jobs, legs), version)
        return totals
    aggregations = [
        F.sum("num_jobs").alias("num_jobs"),
        F.sum("num_stops").alias("num_stops"),
        total_seconds(col("work_seconds")).alias("work_seconds"),
    ]
    with temp_dir(spark) as work_dir:
        increments = (
            _compute_increments(
                index.log, last_checkpoint.num_parts, checkpoint.num_parts
            )
            .groupBy(*_KEY_COLUMNS)
            .agg(*aggregations)
        )
        totals.merge(materialize(increments, work_dir), version, aggregations)
    return totals


def _compute_increments(log: JobLog, start: int, stop: int) -> DataFrame:
    """Compute each job's increment to the totals from a range of index parts.

    A new job contributes all its legs, even those stored before it; an existing job contributes only its new legs.
    Only partially loaded trips gain rows, and none of their legs has been counted yet.
    """
    new_entries = log.read_parts(start, stop)
    (existing_entries,) = prefilter_stored_tables(
        new_entries, log.read(start).filter("NOT has_job OR leg_mask = 0")
    )
    existing_entries = existing_entries.join(
        new_entries, "job_id", "left_semi"
    ).withColumn("has_job", lit(False))
    return (
        new_entries.unionByName(existing_entries)
        .groupBy("job_id")
        .agg(
            *(F.max(name).alias(name) for name in _KEY_COLUMNS),
            count_if("has_job").alias("num_jobs"),
            F.sum(bit_count("leg_mask")).alias("num_stops"),
            total_seconds(zeroifnull("work_seconds")).alias("work_seconds"),
        )
        .filter("driver_id IS NOT NULL")
    )


def _checkpoint_path(location: str, version: int) -> str:
    return files.join(location, f"_covered-by-{version}.json")
