"""Validate, archive and load one batch of lines.

Writes are idempotent: each table accepts a given batch name at most once. A batch can therefore be retried
after a failure at any point: completed writes are skipped and the rest are run.

Input rows need a unique ``line_id``, a ``file_name`` and the ``line``. They are parsed once into a staging
table, from which each write reads only the columns it needs.
"""

import logging
import uuid
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_date, lit, size, zeroifnull

from tripledger.concurrency import run_concurrently
from tripledger.ingest.job_index import JobIndex, scan_index_entries
from tripledger.operators.trips import (
    ARRIVAL_ORDER,
    validate_for_loading,
    deduplicate_jobs_adaptive,
    to_job_rows,
    to_leg_rows,
    mark_new_rows,
    prefilter_stored_tables,
)
from tripledger.operators.validation import TRIP_COLUMNS, Rules, validate_lines
from tripledger.schemas import JOBS_SCHEMA
from tripledger.sources.scratch import materialize, temp_dir
from tripledger.sources.tables import Table
from tripledger.sources.warehouse import TRIP_TABLES, Warehouse, WriteConflictError

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Load metrics for a batch. Each line is counted in the first of the five categories that it matches."""

    batch: str
    num_lines: int
    num_bad: int
    num_unloadable: int
    num_known: int
    num_duplicate: int
    num_added: int
    legs_added: int


def new_batch_name() -> str:
    """Generate a unique name for an unnamed batch."""
    return uuid.uuid4().hex


def ingest_lines(
    lines: DataFrame, warehouse: Warehouse, batch: str, rules: Rules = Rules.STANDARD
) -> None:
    """Archive a batch and load its new trips. The load report is written last and marks the batch as complete."""
    if warehouse.load_reports.has_batch(batch):
        return
    with temp_dir(warehouse.spark) as work_dir:
        validated, index = run_concurrently(
            warehouse.spark,
            lambda: materialize(validate_for_loading(lines, rules), work_dir),
            lambda: JobIndex(warehouse).refresh(without=batch),
        )
        report, _ = run_concurrently(
            warehouse.spark,
            lambda: _load(
                validated, warehouse, index, batch, work_dir, rules, report_files=True
            ),
            lambda: archive_validated_lines(validated, warehouse, batch),
        )
    _write_load_report(report, warehouse)


def archive_only(
    lines: DataFrame, warehouse: Warehouse, batch: str, rules: Rules = Rules.STANDARD
) -> None:
    """Append every line verbatim to the good or bad archive, without loading any trips."""
    with temp_dir(warehouse.spark) as work_dir:
        archive_validated_lines(
            materialize(validate_lines(lines, rules), work_dir), warehouse, batch
        )


def load_only(
    lines: DataFrame,
    warehouse: Warehouse,
    batch: str,
    tables: Sequence[str] = TRIP_TABLES,
    quarantine_bad: bool = False,
) -> LoadReport:
    """Load a batch's new trips into one or both tables using the standard rules, without archiving.

    With ``quarantine_bad``, invalid lines are quarantined too. Uses the job index if one exists, but does not
    create one.
    """
    legs_expr = "legs" if "legs" in tables else "slice(legs, 1, 0) AS legs"
    with temp_dir(warehouse.spark) as work_dir:
        validated, index = run_concurrently(
            warehouse.spark,
            lambda: materialize(
                validate_for_loading(lines, values=[*JOBS_SCHEMA.names, legs_expr]),
                work_dir,
            ),
            lambda: (
                JobIndex(warehouse).refresh(without=batch)
                if JobIndex.is_kept(warehouse)
                else None
            ),
        )
        report = _load(
            validated,
            warehouse,
            index,
            batch,
            work_dir,
            tables=tables,
            quarantine_bad=quarantine_bad,
        )
    _write_load_report(report, warehouse)
    return report


def select_first_versions(validated: DataFrame) -> DataFrame:
    """Deduplicate the output of ``validate_for_loading``, keeping the first loadable line for each job."""
    loadable = validated.filter("is_loadable").select(
        "line_id", *ARRIVAL_ORDER, *TRIP_COLUMNS
    )
    return deduplicate_jobs_adaptive(loadable, [*ARRIVAL_ORDER, "line_id"])


def append_trips(
    trips: DataFrame, jobs: Table, legs: Table, warehouse: Warehouse, batch: str
) -> None:
    """Append the ``new_legs`` of staged trips and the jobs marked ``is_new``, skipping empty writes."""
    # Write legs first so that readers never see a new job without its legs.
    for table, df in (
        (legs, to_leg_rows(trips, "new_legs")),
        (jobs, to_job_rows(trips.filter("is_new"))),
    ):
        if not df.isEmpty():
            table.append(df, batch)
    if warehouse.jobs != jobs:
        raise WriteConflictError(warehouse.table_dir)


def quarantine_skipped_lines(
    validated: DataFrame,
    selected: DataFrame,
    warehouse: Warehouse,
    batch: str,
    include_invalid: bool = False,
) -> None:
    """Quarantine the lines not in ``selected``: ``unloadable``, ``duplicate`` and, optionally, invalid lines."""
    # Only jobs with multiple lines have duplicates, so keep the raw text of all other jobs out of the shuffle.
    (candidates,) = prefilter_stored_tables(
        selected.filter("num_lines > 1"), validated.filter("is_loadable")
    )
    duplicates = candidates.join(selected.select("line_id"), "line_id", "left_anti")
    skipped = validated.filter(
        (col("is_good") | lit(include_invalid)) & ~col("is_loadable")
    ).unionByName(duplicates)
    reason_expr = "CASE WHEN is_loadable THEN 'duplicate' WHEN is_good THEN 'unloadable' ELSE error_type END AS reason"
    if not skipped.isEmpty():
        warehouse.quarantine.append(skipped.selectExpr("*", reason_expr), batch)


def archive_validated_lines(
    validated: DataFrame, warehouse: Warehouse, batch: str
) -> None:
    """Append validated lines to the good or bad archive according to ``is_good``."""
    lines_with_date = validated.withColumn("run_date", current_date())
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.good_archive.append(lines_with_date.filter("is_good"), batch),
        lambda: warehouse.bad_archive.append(
            lines_with_date.filter("NOT is_good"), batch
        ),
    )


def _load(
    validated: DataFrame,
    warehouse: Warehouse,
    index: JobIndex | None,
    batch: str,
    work_dir: str,
    rules: Rules = Rules.STANDARD,
    tables: Sequence[str] = TRIP_TABLES,
    quarantine_bad: bool = False,
    report_files: bool = False,
) -> LoadReport:
    jobs, legs = (index.jobs, index.legs) if index else warehouse.trip_tables()
    for name, table in zip(TRIP_TABLES, (jobs, legs), strict=True):
        if name in tables:
            table.create()
    # Exclude rows written by an interrupted attempt at this batch, so that a retry produces the same result.
    loadable = validated.filter("is_loadable")
    stored = (
        prefilter_stored_tables(loadable, index.read(batch))[0]
        if index
        else scan_index_entries(warehouse, loadable, batch, tables)
    )
    trips = mark_new_rows(select_first_versions(validated), stored, rules)
    if "jobs" not in tables:
        trips = trips.withColumn("is_new", size("new_legs") > 0)
    trips = materialize(trips.drop("legs"), work_dir)
    trips_to_write = (
        trips if "jobs" in tables else trips.withColumn("is_new", lit(False))
    )

    def write_trips() -> None:
        append_trips(trips_to_write, jobs, legs, warehouse, batch)
        if index:
            index.refresh()

    writes = [
        write_trips,
        lambda: quarantine_skipped_lines(
            validated, trips, warehouse, batch, quarantine_bad
        ),
    ]
    if report_files:
        writes.append(
            lambda: warehouse.records("file_reports").append(
                _count_by_file(validated, trips_to_write), batch
            )
        )
    report, *_ = run_concurrently(
        warehouse.spark, lambda: _build_load_report(validated, trips, batch), *writes
    )
    return report


def _build_load_report(
    validated: DataFrame, trips: DataFrame, batch: str
) -> LoadReport:
    line_counts = validated.selectExpr(
        "1 AS num_lines",
        "INT(NOT is_good) AS num_bad",
        "INT(is_good AND NOT is_loadable) AS num_unloadable",
    )
    trip_counts = trips.selectExpr(
        "IF(is_new, 0, num_lines) AS num_known",
        "IF(is_new, num_lines - 1, 0) AS num_duplicate",
        "INT(is_new) AS num_added",
        "size(new_legs.leg) AS legs_added",
    )
    counts = line_counts.unionByName(trip_counts, allowMissingColumns=True)
    totals = counts.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in counts.columns)
    )
    return LoadReport(batch, **totals.first().asDict())


def _count_by_file(validated: DataFrame, trips: DataFrame) -> DataFrame:
    line_counts = validated.selectExpr(
        "file_name", "INT(is_good) AS num_good", "INT(NOT is_good) AS num_bad"
    )
    trip_counts = trips.selectExpr(
        "file_name", "INT(is_new) AS jobs_added", "size(new_legs.leg) AS legs_added"
    )
    counts = line_counts.unionByName(trip_counts, allowMissingColumns=True)
    return counts.groupBy("file_name").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in counts.columns[1:])
    )


def _write_load_report(report: LoadReport, warehouse: Warehouse) -> None:
    columns = (lit(value).alias(name) for name, value in asdict(report).items())
    report_df = warehouse.spark.range(1, numPartitions=1).select(
        *columns, current_date().alias("run_date")
    )
    warehouse.load_reports.append(report_df, report.batch)
    _log.info("%s", report)
