"""Tables in a data directory, and the readers used by reports.

Each table has two locations in a data directory, either of which may be absent. ``<name>.parquet`` is an externally
produced, read-only Parquet file or directory. ``<name>/batch=...`` holds the appended batches. Once a
table has been rewritten, both locations are under its latest snapshot.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripledger import schemas
from tripledger.concurrency import run_concurrently
from tripledger.sources import files, scratch
from tripledger.sources.corrections import REVISION, TripTable
from tripledger.sources.editions import Snapshot
from tripledger.sources.layouts import (
    DAY_COLUMN,
    DAY_SOURCE_COLUMNS,
    write_with_matching_layout,
)
from tripledger.sources.tables import PARQUET_SUFFIX, Table, compute_file_fingerprint

TRIP_TABLES = ("jobs", "legs")
ARCHIVE_TABLES = ("good_archive", "bad_archive")
AUDIT_TABLES = (
    *ARCHIVE_TABLES,
    "quarantine",
    "repairs",
    "file_reports",
    "load_reports",
)

_HISTORY_FILE = "_history"


class WriteConflictError(RuntimeError):
    """Raised when two jobs write to the same tables concurrently. The failed job must be rerun."""

    def __init__(self, table_dir: str):
        super().__init__(
            f"Another job wrote the tables of {table_dir} meanwhile. Run this one again."
        )


@dataclass(frozen=True)
class Warehouse:
    """The trip tables and audit tables (two line archives, the quarantine, and load and repair reports).

    Archives are stored in ``archive_dir`` if set, and everything else in ``table_dir``. With ``history_dir``,
    the warehouse extends the tables of another data directory without copying or modifying them.
    A warehouse supports any number of concurrent readers, but only one writer at a time.
    """

    spark: SparkSession
    table_dir: str
    archive_dir: str | None = None
    history_dir: str | None = None

    @classmethod
    def continuing(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> Warehouse:
        """Create a warehouse that extends the tables in ``data_dir`` and writes all changes to ``output_dir``.

        Pass the same path for both to update in place. Without ``output_dir``, changes go to a new
        scratch directory on the cluster's shared storage, which makes any load a dry run.
        """
        output_dir = output_dir or scratch.new_scratch_path(spark)
        in_place = files.qualify_path(spark, output_dir) == files.qualify_path(
            spark, data_dir
        )
        warehouse = cls(spark, output_dir, history_dir=None if in_place else data_dir)
        warehouse.remember_history()
        return warehouse

    def remember_history(self) -> None:
        """Persist the ``history_dir`` path in each output directory so that later readers see all rows."""
        if not self.history_dir:
            return
        history_path = files.qualify_path(self.spark, self.history_dir)
        for output_dir in {
            files.qualify_path(self.spark, path)
            for path in (self.table_dir, self.archive_dir)
            if path
        }:
            stored_path = files.read_text_file_if_exists(
                self.spark, files.join(output_dir, _HISTORY_FILE)
            )
            if stored_path and stored_path != history_path:
                raise ValueError(
                    f"{output_dir} continues {stored_path}, so it cannot continue {history_path}."
                )
            if not stored_path and output_dir != history_path:
                files.write_text_file(
                    self.spark, files.join(output_dir, _HISTORY_FILE), history_path
                )

    @property
    def incoming_lines(self) -> Table:
        """Lines pending ingestion, for senders that deliver a table rather than text files."""
        location = files.join(self.table_dir, "incoming_lines")
        return Table(
            self.spark,
            location,
            schemas.INCOMING_LINES_SCHEMA,
            (location + PARQUET_SUFFIX,),
        )

    @property
    def jobs(self) -> TripTable:
        """One row per trip."""
        return self.trip_tables()[0]

    @property
    def legs(self) -> TripTable:
        """One row per stop."""
        return self.trip_tables()[1]

    @property
    def good_archive(self) -> Table:
        """Every accepted line, verbatim."""
        return self.records("good_archive")

    @property
    def bad_archive(self) -> Table:
        """Every rejected line, verbatim, with the reason."""
        return self.records("bad_archive")

    @property
    def quarantine(self) -> Table:
        """Lines quarantined during a load, with the reason."""
        return self.records("quarantine")

    @property
    def load_reports(self) -> Table:
        """One row of counts per completed load."""
        return self.records("load_reports")

    def trip_tables(self) -> tuple[TripTable, TripTable]:
        """Return ``jobs`` and ``legs`` with the same snapshot and corrections, even during a concurrent publish."""
        snapshot = self._edition("jobs")
        revision_names = files.matches(self.spark, snapshot.folder, f"{REVISION}-*")
        corrections = tuple(
            files.join(snapshot.folder, name) for name in revision_names
        )
        base_warehouse = self._earlier(snapshot)

        def build_table(name: str, base: TripTable | None) -> TripTable:
            table_kwargs = _get_table_kwargs(snapshot, name, base)
            return TripTable(
                self.spark,
                **table_kwargs,
                corrections=(base.corrections if base else ()) + corrections,
            )

        return tuple(
            map(
                build_table,
                TRIP_TABLES,
                base_warehouse.trip_tables() if base_warehouse else (None, None),
            )
        )

    def records(self, name: str) -> Table:
        """Return one of the ``AUDIT_TABLES``. Only the archives include rows from the history directory."""
        snapshot = self._edition(name)
        base_warehouse = self._earlier(snapshot) if name in ARCHIVE_TABLES else None
        table_kwargs = _get_table_kwargs(
            snapshot, name, base_warehouse and base_warehouse.records(name)
        )
        return Table(
            self.spark,
            **table_kwargs,
            merged_batches=frozenset(snapshot.merged_batches),
        )

    def cold(self, name: str) -> Table:
        """Return a read-only table of the rows expired to cold storage from a trip table or an archive."""
        snapshot = self._edition(name)
        base_warehouse = self._history_of(snapshot.data_dir)
        cold_paths = tuple(
            self.cold_location(name, batch_id) for batch_id in snapshot.cold_lots
        )
        history = (
            base_warehouse.cold(name).history if base_warehouse else ()
        ) + cold_paths
        return Table(
            self.spark,
            files.join(snapshot.data_dir, "cold", name),
            schemas.TABLE_SCHEMAS[name],
            history,
        )

    def cold_location(self, name: str, batch_id: str) -> str:
        """Return the path of a cold storage batch, visible only once a snapshot without its rows references it."""
        return files.join(self._data_dir(name), "cold", batch_id, name + PARQUET_SUFFIX)

    def expired_ids(self) -> DataFrame:
        """Return the ``job_id`` of each job and leg in cold storage."""
        return DataFrame.union(
            *(self.cold(name).read().select("job_id") for name in TRIP_TABLES)
        )

    def fingerprint(self) -> str:
        """Fingerprint the trip data preceding the first batch. Snapshots are immutable; external files may change."""
        if snapshot_number := self._edition("jobs").number:
            return f"edition-{snapshot_number:06d}"
        return compute_file_fingerprint(
            self.spark, [path for table in self.trip_tables() for path in table.history]
        )

    def state(self) -> tuple:
        """Return a version token that changes with every write to jobs or legs."""
        return tuple((table, table.batches()) for table in self.trip_tables())

    def replace_trips(
        self,
        jobs: DataFrame,
        legs: DataFrame,
        based_on: tuple | None = None,
        cold_lot: str | None = None,
    ) -> None:
        """Atomically publish a new snapshot of both trip tables, preserving their storage layout.

        If the rows derive from the tables, ``based_on`` is their ``state`` captured before the read. Nothing
        is published if the tables have changed since, as that would overwrite the concurrent write.
        """

        def write_table(name: str, df: DataFrame, staging_dir: str) -> None:
            table = getattr(self, name)
            reference_location = next(iter(table.locations()), None)
            write_with_matching_layout(
                reference_location,
                df.to(table.schema),
                DAY_SOURCE_COLUMNS[name],
                files.join(staging_dir, name + PARQUET_SUFFIX),
            )

        with self._edition("jobs").publishing_next(cold_lot=cold_lot) as staging_dir:
            run_concurrently(
                self.spark,
                partial(write_table, "jobs", jobs, staging_dir),
                partial(write_table, "legs", legs, staging_dir),
            )
            self._require_state(based_on)

    def correct_trips(self, jobs: DataFrame, legs: DataFrame, based_on: tuple) -> None:
        """Atomically upsert whole trips into both tables without rewriting other rows."""
        revision = len(self.jobs.corrections) + 1

        def write_revision(name: str, df: DataFrame, staging_dir: str) -> None:
            revision_df = df.to(schemas.TABLE_SCHEMAS[name]).withColumn(
                REVISION, lit(revision)
            )
            revision_df.hint("rebalance").write.parquet(
                files.join(staging_dir, name + PARQUET_SUFFIX)
            )

        with files.publishing(
            self.spark, self._edition("jobs").folder, f"{REVISION}-{revision:06d}"
        ) as staging_dir:
            run_concurrently(
                self.spark,
                partial(write_revision, "jobs", jobs, staging_dir),
                partial(write_revision, "legs", legs, staging_dir),
            )
            self._require_state(based_on)

    def replace_records(
        self, name: str, df: DataFrame, batches: list[str], cold_lot: str | None = None
    ) -> None:
        """Publish a new snapshot of one of the ``AUDIT_TABLES``, failing if its batches differ from ``batches``."""
        with self._edition(name).publishing_next(batches, cold_lot) as staging_dir:
            rebalance_columns = ["run_date"] if name in ARCHIVE_TABLES else []
            df.hint("rebalance", *rebalance_columns).write.parquet(
                files.join(staging_dir, name + PARQUET_SUFFIX)
            )
            if self.records(name).batches() != batches:
                raise WriteConflictError(self.table_dir)

    def _require_state(self, expected_state: tuple | None) -> None:
        if expected_state and expected_state != self.state():
            raise WriteConflictError(self.table_dir)

    def _data_dir(self, name: str) -> str:
        return (
            self.archive_dir
            if self.archive_dir and name in ARCHIVE_TABLES
            else self.table_dir
        )

    def _edition(self, name: str) -> Snapshot:
        return Snapshot(
            self.spark,
            self._data_dir(name),
            "edition" if name in TRIP_TABLES else f"{name}-edition",
        )

    def _earlier(self, snapshot: Snapshot) -> Warehouse | None:
        """Return the base warehouse, if any, unless a published snapshot already includes its rows."""
        return None if snapshot.number else self._history_of(snapshot.data_dir)

    def _history_of(self, data_dir: str) -> Warehouse | None:
        history_dir = self.history_dir or files.read_text_file_if_exists(
            self.spark, files.join(data_dir, _HISTORY_FILE)
        )
        return Warehouse(self.spark, history_dir) if history_dir else None


def read_jobs(
    spark: SparkSession, data_dir: str, since: date | None = None
) -> DataFrame:
    """Read the stored jobs, optionally only those starting on or after ``since``."""
    return read_existing(
        Warehouse(spark, data_dir).jobs, DAY_SOURCE_COLUMNS["jobs"], since
    )


def read_legs(
    spark: SparkSession, data_dir: str, since: date | None = None
) -> DataFrame:
    """Read the stored legs, optionally only those with an arrival time on or after ``since``."""
    return read_existing(
        Warehouse(spark, data_dir).legs, DAY_SOURCE_COLUMNS["legs"], since
    )


def read_trips(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read jobs and legs. Job files are listed first so a concurrent load never exposes a job without its legs."""
    jobs, legs = Warehouse(spark, data_dir).trip_tables()
    return read_existing(jobs), read_existing(legs)


def read_existing(
    table: Table, time_column: str | None = None, since: date | None = None
) -> DataFrame:
    """Read a table, raising if it is missing so that a mistyped path is not mistaken for an empty table.

    The ``since`` filter is pushed down to the Parquet scan and prunes partitions if the table is partitioned by day.
    """

    def filter_since(df: DataFrame) -> DataFrame:
        df = df.filter(col(time_column) >= lit(since).cast("timestamp_ntz"))
        return df.filter(col(DAY_COLUMN) >= since) if DAY_COLUMN in df.columns else df

    _require_table_exists(table)
    return table.read(narrow=filter_since) if since else table.read()


def stream_existing(table: Table) -> DataFrame:
    """Stream a table as files arrive in any of its locations, raising if the table is missing."""
    _require_table_exists(table)
    return table.stream()


def _get_table_kwargs(snapshot: Snapshot, name: str, base: Table | None) -> dict:
    location = files.join(snapshot.folder, name)
    history = (*base.history, base.location) if base else ()
    return {
        "location": location,
        "schema": schemas.TABLE_SCHEMAS[name],
        "history": (*history, location + PARQUET_SUFFIX),
    }


def _require_table_exists(table: Table) -> None:
    if not table.locations():
        raise FileNotFoundError(
            f"There is no table at {table.location} or {table.location}{PARQUET_SUFFIX}"
        )
