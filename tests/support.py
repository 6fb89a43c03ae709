"""Helpers for building small test tables and comparing results."""

import json
import math
import os
import threading
import warnings
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tripledger import schemas

TABLE_SCHEMAS = {
    "incoming_lines": schemas.INCOMING_LINES_SCHEMA,
    "jobs": schemas.JOBS_SCHEMA,
    "legs": schemas.LEGS_SCHEMA,
    "good_archive": schemas.ARCHIVE_SCHEMA[:2],
    "bad_archive": schemas.ARCHIVE_SCHEMA[:2],
}

BASE_TIME = datetime(2024, 4, 29, 8)


def timestamp_at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after ``BASE_TIME``, a Monday morning."""
    return BASE_TIME + timedelta(minutes=minutes)


def job(
    job_id: str, driver_id: str = "d", start: float = 0, end: float = 600, **changes
) -> dict:
    """Build a row of the jobs table; ``start`` and ``end`` are minutes after ``BASE_TIME``."""
    start_fields = {
        "start_time": timestamp_at(start),
        "start_state": "LOADED",
        "start_xcoord": 40.0,
        "start_ycoord": 60.0,
    }
    end_fields = {
        "end_time": timestamp_at(end),
        "end_state": "UNLOADED",
        "end_xcoord": 40.0,
        "end_ycoord": 60.0,
    }
    return {
        "job_id": job_id,
        "driver_id": driver_id,
        **start_fields,
        **end_fields,
        **changes,
    }


def leg(
    job_id: str,
    leg_number: int,
    arrive: float = 60,
    leave: float = 70,
    position=(40.3, 60.4),
    **changes,
) -> dict:
    """Build a row of the legs table; ``arrive`` and ``leave`` are minutes after ``BASE_TIME``."""
    keys = {"leg_id": f"{job_id}_{leg_number}", "job_id": job_id, "leg": leg_number}
    times = {"arrive_time": timestamp_at(arrive), "leave_time": timestamp_at(leave)}
    return {
        **keys,
        **times,
        "type": "LOAD",
        "xcoord": position[0],
        "ycoord": position[1],
        **changes,
    }


def stop(leg_number: int, **changes) -> dict:
    """Build a valid value for a trip's ``leg_<leg_number>`` field, with optional overrides."""
    return {
        "arrive_time": timestamp_at(20 * leg_number).isoformat(),
        "type": "LOAD",
        "leave_time": timestamp_at(20 * leg_number + 5).isoformat(),
        "coordinate": [40 + leg_number / 100, 60.5],
        **changes,
    }


def make_trip(
    job_id: object = "j", num_legs: int = 2, without: Sequence[str] = (), **changes
) -> dict:
    """Build a valid trip record, then apply ``changes`` and drop the fields in ``without``."""
    fields = {
        "job_id": job_id,
        "driver_id": "d",
        "start_time": timestamp_at(0).isoformat(),
        "start_state": "LOADED",
        "start_coordinate": [40.0, 60.5],
        **{
            f"leg_{leg_number}": stop(leg_number)
            for leg_number in range(1, num_legs + 1)
        },
        "end_time": timestamp_at(600).isoformat(),
        "end_state": "UNLOADED",
        "end_coordinate": [40.5, 60.5],
        **changes,
    }
    return {name: value for name, value in fields.items() if name not in without}


def line(*args, **changes) -> str:
    """Build a trip with ``make_trip`` and serialize it to JSON."""
    return json.dumps(make_trip(*args, **changes))


def incoming(
    *lines: str | None, file_name: str = "a.txt", first_id: int = 0
) -> list[dict]:
    """Build rows of the incoming_lines table."""
    return [
        {
            "line_id": line_id,
            "file_name": file_name,
            "landed_at": timestamp_at(1440),
            "line": line,
        }
        for line_id, line in enumerate(lines, first_id)
    ]


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_dataframe(
    spark: SparkSession, table_name: str, rows: Iterable[dict]
) -> DataFrame:
    """Build a DataFrame for a table, repartitioned so it is evaluated by tasks rather than folded into the plan."""
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    ).repartition(3)


def write_tables(folder: Path, **rows_by_table: Iterable[dict]) -> str:
    """Write every table to ``folder`` as Parquet and return its path; omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, ())),
            folder / f"{name}.parquet",
        )
    return str(folder)


def add_file(folder: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append a Parquet part file to a table stored as a directory."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(
        map(tuple, result.select(*columns or result.columns).collect()), key=_sort_key
    )


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that columns, types and rows match a DuckDB query in any order, allowing for float summation error."""
    actual = result.toArrow()
    expected = run_sql(sql, data_dir)
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    assert actual.num_rows == expected.num_rows
    sort_columns = [
        f.name
        for f in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual_rows, expected_rows = (
        sorted(
            (tuple(row.values()) for row in table.select(sort_columns).to_pylist()),
            key=_sort_key,
        )
        for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{sort_columns}: {actual_row} != {expected_row}"


@contextmanager
def unreadable(paths: Iterable[Path]) -> Iterator[None]:
    """Temporarily zero-fill files, preserving size and mtime, so that any job that reads one fails."""
    originals = {path: (path.read_bytes(), path.stat().st_mtime_ns) for path in paths}
    assert originals

    def overwrite_files(zero_fill: bool) -> None:
        for path, (content, mtime_ns) in originals.items():
            path.write_bytes(bytes(len(content)) if zero_fill else content)
            os.utime(path, ns=(mtime_ns, mtime_ns))

    overwrite_files(zero_fill=True)
    try:
        yield
    finally:
        overwrite_files(zero_fill=False)


@contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[None]:
    """Repeatedly simulate losing the host that holds all shuffle files, forcing Spark to recompute them.

    The failure is injected at most once per job, since Spark aborts a stage after four consecutive failures.
    """
    context = spark._jsc.sc()
    status_tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    affected_job_ids = set()
    stop_event = threading.Event()

    def inject_host_loss() -> None:
        while not stop_event.wait(0.002):
            active_job_ids = set(status_tracker.getActiveJobsIds())
            if active_job_ids and not active_job_ids & affected_job_ids:
                affected_job_ids.update(active_job_ids)
                context.dagScheduler().workerRemoved("worker", host, "lost on purpose")

    failed_before = _get_executor_summary(spark).failedTasks()
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inject_host_loss)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    if _get_executor_summary(spark).failedTasks() == failed_before:
        warnings.warn(
            "Every loss came too late for a task to miss its shuffle files.",
            stacklevel=3,
        )


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the total shuffle bytes written by its jobs."""
    bytes_before = _get_executor_summary(spark).totalShuffleWrite()
    action()
    return _get_executor_summary(spark).totalShuffleWrite() - bytes_before


def get_physical_plan(result: DataFrame) -> str:
    return result._jdf.queryExecution().executedPlan().toString()


def get_last_shuffle_bytes(executed_df: DataFrame) -> int:
    """Return the size in bytes of the last shuffle. The DataFrame must already have been collected."""
    node = executed_df._jdf.queryExecution().executedPlan().executedPlan().plan()
    while node.nodeName() != "ShuffleQueryStage":
        node = node.children().head()
    return node.plan().metrics().apply("dataSize").value()


def _get_executor_summary(spark: SparkSession):
    context = spark._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver")


def _sort_key(row: tuple) -> tuple:
    return tuple((value is not None, value) for value in row)


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
