"""A narrow index of the rows stored for each job, so that a batch can avoid scanning ``jobs`` and ``legs``.

The index is derived from those tables and can be deleted at any time. It has one part per batch or correction,
and is rebuilt when the base files (those preceding the first batch) change, for example during compaction.
"""

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, bool_or, col, when

from tripledger.functions.clock import total_seconds
from tripledger.operators.segments import work_seconds
from tripledger.operators.trips import prefilter_stored_tables
from tripledger.schemas import JOB_INDEX_SCHEMA
from tripledger.sources import files
from tripledger.sources.job_log import JobLog
from tripledger.sources.tables import EMPTY_BATCH
from tripledger.sources.warehouse import TRIP_TABLES, Warehouse, read_trips

_INDEX_DIR = "job_index"


class JobIndex:
    """Index of the current snapshot of a warehouse's trip tables. A job may have rows in several parts of ``log``."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.jobs, self.legs = warehouse.trip_tables()
        self.fingerprint = warehouse.fingerprint()
        location = files.join(warehouse.table_dir, _INDEX_DIR, self.fingerprint)
        self.log = JobLog(warehouse.spark, location, JOB_INDEX_SCHEMA, _condense)

    @staticmethod
    def is_kept(warehouse: Warehouse) -> bool:
        """Return whether the warehouse has an index, even a stale one."""
        return files.exists(
            warehouse.spark, files.join(warehouse.table_dir, _INDEX_DIR)
        )

    def refresh(self, without: str | None = None) -> Self:
        """Index new batches and corrections, excluding the in-progress batch named by ``without``."""
        if not self.log.exists():
            history = build_index_entries(
                self.jobs.read_history(), self.legs.read_history()
            )
            self.log.start_from(
                history.unionByName(
                    _build_expired_entries(self._warehouse.expired_ids())
                )
            )
        indexed_labels = set(self.log.labels())
        job_batches = set(self.jobs.batches())
        leg_batches = set(self.legs.batches())
        for batch in sorted((job_batches | leg_batches) - {without, EMPTY_BATCH}):
            # A load interrupted between its legs and jobs writes is indexed in two parts.
            unindexed_tables = [
                name
                for name, batches in (("jobs", job_batches), ("legs", leg_batches))
                if batch in batches
                and not indexed_labels & {f"{name}-{batch}", f"jobs_legs-{batch}"}
            ]
            if unindexed_tables:
                jobs, legs = (
                    getattr(self, name).read_batches(
                        [batch] * (name in unindexed_tables)
                    )
                    for name in TRIP_TABLES
                )
                self.log.append(
                    merge_index_entries(build_index_entries(jobs, legs)),
                    f"{'_'.join(unindexed_tables)}-{batch}",
                )
        for number, correction_dir in enumerate(self.jobs.corrections):
            if f"correction-{number}" not in indexed_labels:
                self.log.append(
                    merge_index_entries(
                        build_index_entries(
                            *read_trips(self._warehouse.spark, correction_dir)
                        )
                    ),
                    f"correction-{number}",
                )
        return self

    def read(self, without: str | None = None) -> DataFrame:
        """Read the index entries, excluding the last part if it belongs to the retried batch ``without``."""
        labels = self.log.labels()
        return self.log.read(
            len(labels) - bool(labels and labels[-1].partition("-")[2] == without)
        )


def build_index_entries(jobs: DataFrame, legs: DataFrame) -> DataFrame:
    """Build one ``JOB_INDEX_SCHEMA`` row for each row of ``jobs`` and ``legs``."""
    job_entries = jobs.selectExpr(
        "job_id",
        "true AS has_job",
        "0 AS leg_mask",
        "driver_id",
        "DATE(start_time) AS sdate",
    )
    leg_entries = legs.withColumn("work_seconds", work_seconds())
    leg_entries = leg_entries.selectExpr(
        "job_id", "false AS has_job", "shiftleft(1, leg) AS leg_mask", "work_seconds"
    )
    return job_entries.unionByName(leg_entries, allowMissingColumns=True)


def merge_index_entries(rows: DataFrame) -> DataFrame:
    """Aggregate index entries into one row per job."""
    return rows.groupBy("job_id").agg(
        bool_or("has_job").alias("has_job"),
        bit_or("leg_mask").alias("leg_mask"),
        F.max("driver_id").alias("driver_id"),
        F.max("sdate").alias("sdate"),
        total_seconds(col("work_seconds")).alias("work_seconds"),
    )


def scan_index_entries(
    warehouse: Warehouse,
    trips: DataFrame,
    without: str | None = None,
    tables: Sequence[str] = TRIP_TABLES,
) -> DataFrame:
    """Build entries for ``trips`` by scanning the tables, for one-off loads where an index is not worth the cost."""
    stored_tables = zip(TRIP_TABLES, warehouse.trip_tables(), strict=True)
    dfs = (
        table.read(without) if name in tables else table.union([])
        for name, table in stored_tables
    )
    jobs, legs, expired_ids = prefilter_stored_tables(
        trips, *dfs, warehouse.expired_ids()
    )
    return build_index_entries(jobs, legs).unionByName(
        _build_expired_entries(expired_ids)
    )


def _build_expired_entries(expired_ids: DataFrame) -> DataFrame:
    """Mark trips in cold storage as fully loaded, so that their jobs and legs are never reinserted."""
    return expired_ids.selectExpr("job_id", "true AS has_job", "-1 AS leg_mask").to(
        JOB_INDEX_SCHEMA
    )


def _condense(rows: DataFrame) -> DataFrame:
    """Merge entries, keeping driver, date and work time only for partially loaded trips, as no others can gain rows."""
    is_partially_loaded = ~col("has_job") | (col("leg_mask") == 0)
    return merge_index_entries(rows).withColumns(
        {
            name: when(is_partially_loaded, col(name))
            for name in ("driver_id", "sdate", "work_seconds")
        }
    )
