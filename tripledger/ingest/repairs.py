"""Handle what an insert-only load skips: backfill missing trips, upsert corrections and reprocess rejected lines."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, size

from tripledger.concurrency import run_concurrently
from tripledger.ingest.batch import append_trips, new_batch_name
from tripledger.ingest.job_index import scan_index_entries
from tripledger.operators.mending import repair_lines
from tripledger.operators.trips import (
    ARCHIVE_ORDER,
    ARRIVAL_ORDER,
    validate_for_loading,
    deduplicate_jobs_adaptive,
    compare_with_stored,
    to_job_rows,
    to_leg_rows,
    mark_new_rows,
    prefilter_stored_tables,
    deduplicate_jobs,
)
from tripledger.operators.validation import TRIP_COLUMNS, Rules
from tripledger.sources.scratch import materialize, temp_dir
from tripledger.sources.warehouse import Warehouse

_CORRECTION_ACTION_SQL = """CASE
    WHEN same_job IS NULL THEN 'inserted'
    WHEN same_job AND same_legs THEN 'unchanged'
    ELSE 'updated'
END"""

_REPAIR_OUTCOME_SQL = """CASE
    WHEN NOT is_loadable THEN 'unrepairable'
    WHEN is_new IS NULL THEN 'duplicate'
    WHEN is_new OR legs_added > 0 THEN 'loaded'
    ELSE 'known'
END"""


def backfill(archived: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Backfill trips missing from either table, using the first version of each in the good archive.

    Unloadable lines are quarantined at most once. Returns one row per job for which rows were added.
    """
    batch = new_batch_name()
    with temp_dir(warehouse.spark) as work_dir:
        validated = materialize(
            validate_for_loading(archived.drop("error_type")), work_dir
        )
        loadable = validated.filter("is_loadable").select(*ARCHIVE_ORDER, *TRIP_COLUMNS)
        trips, _ = run_concurrently(
            warehouse.spark,
            lambda: _load_missing(loadable, ARCHIVE_ORDER, warehouse, batch, work_dir),
            lambda: _quarantine_if_absent(
                validated.filter("NOT is_loadable"), warehouse, batch
            ),
        )
        backfilled = trips.filter("is_new OR legs_added > 0")
        return materialize(
            backfilled.selectExpr(
                "job_id", "run_date", "driver_id", "is_new AS job_added", "legs_added"
            )
        )


def apply_corrections(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Upsert the latest loadable version of each job in ``lines``, replacing all of its legs.

    Only new or changed trips are written, to both tables together. Expired trips stay in cold storage.
    Returns the ``action`` for each unexpired ``job_id`` in the batch: ``inserted``, ``updated`` or ``unchanged``.
    """
    for table in warehouse.trip_tables():
        table.create()
    state = warehouse.state()
    jobs, legs = (table.read() for table in warehouse.trip_tables())
    loadable = (
        validate_for_loading(lines)
        .filter("is_loadable")
        .select(*ARRIVAL_ORDER, *TRIP_COLUMNS)
    )
    with temp_dir(warehouse.spark) as work_dir:
        latest = materialize(
            deduplicate_jobs(loadable, latest=True).select(*TRIP_COLUMNS), work_dir
        )
        diff = compare_with_stored(latest, jobs, legs).withColumn(
            "action", expr(_CORRECTION_ACTION_SQL)
        )
        diff = materialize(
            diff.join(
                *prefilter_stored_tables(latest, warehouse.expired_ids()),
                "job_id",
                "left_anti",
            ),
            work_dir,
        )
        changed = diff.filter("action != 'unchanged'")
        if not changed.isEmpty():
            warehouse.correct_trips(
                to_job_rows(changed), to_leg_rows(changed), based_on=state
            )
        return materialize(diff.select("job_id", "action"))


def reload_repaired(quarantined: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Repair the formatting of quarantined lines, load the recovered trips, and return each line's outcome.

    Lines need a unique ``line_id``. They stay in quarantine, and ``repairs`` records the original and repaired text.
    """
    batch = new_batch_name()
    repairs = warehouse.records("repairs")
    with temp_dir(warehouse.spark) as work_dir:
        validated = materialize(
            _repair_and_validate(quarantined.select("line_id", *ARRIVAL_ORDER)),
            work_dir,
        )
        loadable = validated.filter("is_loadable").select(
            "line_id", *ARRIVAL_ORDER, *TRIP_COLUMNS
        )
        first_versions = _load_missing(
            loadable, (*ARRIVAL_ORDER, "line_id"), warehouse, batch, work_dir
        )
        outcomes = validated.join(
            first_versions.select("line_id", "is_new", "legs_added"), "line_id", "left"
        ).selectExpr(
            "line_id",
            f"{_REPAIR_OUTCOME_SQL} AS outcome",
            "IF(is_loadable, job_id, NULL) AS job_id",
            "IF(is_loadable, mended, NULL) AS repaired_line",
            "is_new IS TRUE AS job_added",
            "zeroifnull(legs_added) AS legs_added",
            *ARRIVAL_ORDER,
        )
        repairs.append(outcomes, batch)
    return repairs.read_batch(batch)


def recover_rejected(
    rejected: DataFrame, warehouse: Warehouse, rules: Rules = Rules.STANDARD
) -> DataFrame:
    """Repair the formatting of lines from the bad archive, and load missing rows from those that pass validation.

    If a job has several such lines, the first one archived is used. Returns one row per job for which rows were
    added, with its original ``line``. The archive is not modified.
    """
    with temp_dir(warehouse.spark) as work_dir:
        validated = _repair_and_validate(rejected.select(*ARCHIVE_ORDER), rules)
        loadable = materialize(
            validated.filter("is_loadable").select(*ARCHIVE_ORDER, *TRIP_COLUMNS),
            work_dir,
        )
        loadable = loadable.withColumn("original", col("line"))
        trips = _load_missing(
            loadable, ARCHIVE_ORDER, warehouse, new_batch_name(), work_dir, rules
        )
        columns = (
            "job_id",
            "run_date",
            "driver_id",
            "is_new AS job_added",
            "legs_added",
            "original AS line",
        )
        return materialize(
            trips.filter("is_new OR legs_added > 0").selectExpr(*columns)
        )


def _repair_and_validate(lines: DataFrame, rules: Rules = Rules.STANDARD) -> DataFrame:
    """Add each line's repaired text as ``mended``, along with the ``validate_for_loading`` results for that text."""
    repaired = repair_lines(lines).selectExpr(
        "* EXCEPT (line, mended)", "line AS original", "mended AS line"
    )
    return (
        validate_for_loading(repaired, rules)
        .withColumnRenamed("line", "mended")
        .withColumnRenamed("original", "line")
    )


def _load_missing(
    loadable: DataFrame,
    order_by: Sequence[str],
    warehouse: Warehouse,
    batch: str,
    work_dir: str,
    rules: Rules = Rules.STANDARD,
) -> DataFrame:
    """Load missing rows from each job's first version, and return those versions with ``is_new`` and ``legs_added``."""
    jobs, legs = warehouse.trip_tables()
    trips = mark_new_rows(
        deduplicate_jobs_adaptive(loadable, order_by),
        scan_index_entries(warehouse, loadable),
        rules,
    )
    trips = materialize(
        trips.drop("legs").withColumn("legs_added", size("new_legs").cast("long")),
        work_dir,
    )
    append_trips(trips, jobs, legs, warehouse, batch)
    return trips


def _quarantine_if_absent(
    unloadable: DataFrame, warehouse: Warehouse, batch: str
) -> None:
    reason_expr = "IF(is_good, 'unloadable', error_type) AS reason"
    lines = unloadable.selectExpr("file_name", "job_id", reason_expr, "line").distinct()
    new_lines = lines.join(
        warehouse.quarantine.read().select("line").distinct(), "line", "left_anti"
    )
    warehouse.quarantine.append(new_lines, batch)
