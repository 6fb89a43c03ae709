"""Streaming metrics for incoming lines, jobs and legs.

Each function processes the files added to its source tables since its last run with the same ``output_dir``,
updates its result in a dedicated subdirectory and returns it. With ``every``, it runs until stopped.

No watermarks are used: trips arrive weeks late and some are dated weeks ahead, so any watermark would
drop rows. Spark's state store holds only state keyed by hour, day or driver. Per-job state
is kept in Parquet tables instead, so that executor memory does not grow with history.

Results for jobs and legs are stored per table generation. When corrections or a compaction replace
rows, a monitor recomputes from scratch to avoid double counting, even while it is running continuously.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    struct,
    to_date,
)

from tripledger.defaults import MONTH_DAYS, SPEED_LIMIT_KMH, WEEK_DAYS
from tripledger.functions.clock import hour_start, mean_seconds, total_seconds
from tripledger.operators.calendar import explode_trailing_windows
from tripledger.operators.segments import build_segments_from_lines, work_seconds
from tripledger.operators.trips import prefilter_stored_tables
from tripledger.operators.validation import with_outcome
from tripledger.sources import files
from tripledger.sources.incoming import stream_incoming_lines
from tripledger.sources.job_log import JobLog
from tripledger.sources.scratch import new_scratch_path, materialize, temp_dir
from tripledger.sources.tables import KeyedTable, Table
from tripledger.sources.warehouse import Warehouse, stream_existing
from tripledger.streaming.queries import keep_updated

# Each state partition writes files in every batch, and a few partitions can hold a century of hourly keys.
_CALENDAR_PARTITIONS = 4

_ALERT_KEY = ["job_id", "driver_id", "end_leg_id"]

# ``keep_updated`` with ``every`` and ``is_current`` already bound.
type _Run = Callable[..., DataFrame]


def stream_error_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count incoming lines by landing hour and validation outcome."""
    counts = (
        with_outcome(stream_incoming_lines(spark, data_dir))
        .groupBy(hour_start("landed_at").alias("hour"), "outcome")
        .agg(count("*").alias("num_lines"))
    )
    table = KeyedTable(
        spark,
        _folder(spark, output_dir, "error_counts"),
        counts.schema,
        ["hour", "outcome"],
    )
    return keep_updated(table, counts, every, state_partitions=_CALENDAR_PARTITIONS)


def stream_hourly_stops(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate stops, loads and mean work time per calendar hour. Late-arriving trips update the affected hours."""

    def run_query(
        _jobs: Table, legs: Table, folder: str, run_stream: _Run
    ) -> DataFrame:
        by_hour = stream_existing(legs).groupBy(hour_start("arrive_time").alias("hour"))
        hourly_stats = by_hour.agg(
            count("*").alias("num_legs"),
            count_if(col("type") == "LOAD").alias("num_loads"),
            mean_seconds(work_seconds()).alias("work_seconds"),
        )
        return run_stream(
            KeyedTable(spark, folder, hourly_stats.schema, ["hour"]),
            hourly_stats,
            state_partitions=_CALENDAR_PARTITIONS,
        )

    return _run_monitor(
        Warehouse(spark, data_dir),
        _folder(spark, output_dir, "hourly_stops"),
        every,
        run_query,
    )


def stream_job_trend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count jobs in rolling 7-day and 30-day windows, each labeled by its last day.

    The stream aggregates daily counts and the windows are summed from those, so a job is counted once
    rather than in each of its 37 windows.
    """

    def run_query(
        jobs: Table, _legs: Table, folder: str, run_stream: _Run
    ) -> DataFrame:
        by_day = stream_existing(jobs).groupBy(to_date("start_time").alias("sdate"))
        daily_counts = by_day.agg(
            count("*").alias("jobs"),
            count_if(col("start_state") == "LOADED").alias("loaded"),
        )
        table = KeyedTable(
            spark,
            folder,
            _sum_rolling_windows(daily_counts).schema,
            ["days", "last_day"],
        )

        def write_batch(batch_df: DataFrame, version: int) -> None:
            table.replace(_sum_rolling_windows(batch_df), version)

        return run_stream(
            table,
            daily_counts,
            output_mode="complete",
            store=write_batch,
            state_partitions=_CALENDAR_PARTITIONS,
        )

    return _run_monitor(
        Warehouse(spark, data_dir),
        _folder(spark, output_dir, "job_trend"),
        every,
        run_query,
    )


def stream_driver_last_position(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track the end position and cargo state of each driver's latest trip, regardless of arrival order."""

    def run_query(
        jobs: Table, _legs: Table, folder: str, run_stream: _Run
    ) -> DataFrame:
        trip_end = struct("job_id", "end_time", "end_state", "end_xcoord", "end_ycoord")
        positions = (
            stream_existing(jobs)
            .groupBy("driver_id")
            .agg(
                max_by(trip_end, struct("end_time", "job_id")).alias("latest"),
                count("*").alias("num_jobs"),
            )
            .select("driver_id", "latest.*", "num_jobs")
        )
        return run_stream(
            KeyedTable(spark, folder, positions.schema, ["driver_id"]), positions
        )

    return _run_monitor(
        Warehouse(spark, data_dir),
        _folder(spark, output_dir, "driver_last_position"),
        every,
        run_query,
    )


def stream_driver_work_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Compute each driver's mean and maximum stop duration from jobs and legs that arrive independently.

    Either side can arrive arbitrarily late, so a stream-stream join would have to keep every row in its state
    store. Two tables are maintained instead: a job-to-driver lookup, and pending stops whose job has not arrived.
    """

    def run_query(jobs: Table, legs: Table, folder: str, run_stream: _Run) -> DataFrame:
        job_drivers = stream_existing(jobs).select("job_id", "driver_id")
        stops = (
            stream_existing(legs)
            .withColumn("work", work_seconds())
            .selectExpr(
                "job_id",
                "1L AS num_stops",
                "work AS total_seconds",
                "work AS max_work_seconds",
            )
        )
        arrivals = job_drivers.unionByName(stops, allowMissingColumns=True)
        driver_lookup = JobLog(
            spark, files.join(folder, "_drivers"), job_drivers.schema
        )
        pending_stops = Table(
            spark, files.join(folder, "_waiting"), arrivals.drop("driver_id").schema
        )
        table = KeyedTable(spark, folder, arrivals.drop("job_id").schema, ["driver_id"])
        return run_stream(
            table,
            arrivals,
            output_mode="append",
            store=partial(_update_stop_totals, table, driver_lookup, pending_stops),
        )

    totals = _run_monitor(
        Warehouse(spark, data_dir),
        _folder(spark, output_dir, "driver_work_time"),
        every,
        run_query,
    )
    return totals.selectExpr(
        "driver_id",
        "num_stops",
        "total_seconds / num_stops AS work_seconds",
        "max_work_seconds",
    )


def stream_speeding_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    limit_kmh: float = SPEED_LIMIT_KMH,
) -> DataFrame:
    """Emit one alert per driving segment above the speed limit, as soon as it appears in a valid line.

    The stored alerts are the only state. A resent trip writes nothing unless it shows a
    higher speed, in which case its alert is updated.
    """
    speeding = (
        build_segments_from_lines(stream_incoming_lines(spark, data_dir))
        .filter(col("is_measurable") & (col("kmh") > limit_kmh))
        .select(*_ALERT_KEY, col("kmh").alias("max_kmh"))
    )
    alerts = KeyedTable(
        spark,
        _folder(spark, output_dir, "speeding_alerts"),
        speeding.schema,
        _ALERT_KEY,
    )
    return keep_updated(
        alerts, speeding, every, "append", partial(_raise_alerts, alerts)
    )


def _folder(spark: SparkSession, output_dir: str | None, name: str) -> str:
    return files.join(output_dir or new_scratch_path(spark), name)


def _run_monitor(
    warehouse: Warehouse,
    folder: str,
    every: str | None,
    run_query: Callable[[Table, Table, str, _Run], DataFrame],
) -> DataFrame:
    """Run a monitor on the trip tables. With ``every``, restart it from scratch whenever their rows are replaced."""
    while True:
        jobs, legs = warehouse.trip_tables()
        is_current = partial(_is_current, warehouse, jobs)
        run_stream = partial(keep_updated, every=every, is_current=is_current)
        result = run_query(
            jobs, legs, files.join(folder, jobs.generation()), run_stream
        )
        if not every or is_current():
            return result


def _is_current(warehouse: Warehouse, jobs: Table) -> bool:
    return warehouse.jobs == jobs


def _sum_rolling_windows(daily_counts: DataFrame) -> DataFrame:
    return (
        explode_trailing_windows(daily_counts, MONTH_DAYS)
        .withColumn("days", explode(lit([WEEK_DAYS, MONTH_DAYS])))
        .filter("age < days")
        .groupBy("days", "last_day")
        .agg(
            F.sum("jobs").alias("num_jobs"), F.sum("loaded").alias("num_started_loaded")
        )
    )


def _update_stop_totals(
    totals: KeyedTable,
    drivers: JobLog,
    waiting: Table,
    arrivals: DataFrame,
    version: int,
) -> None:
    """Merge new and pending stops whose job has arrived into the totals, and buffer the unmatched stops."""
    with temp_dir(waiting.spark) as scratch_dir:
        batch_totals = materialize(
            arrivals.groupBy("job_id", "driver_id").agg(*_build_work_time_aggs()),
            scratch_dir,
        )
        drivers.append(batch_totals.filter("driver_id IS NOT NULL"), str(version))
        stops = (
            batch_totals.filter("driver_id IS NULL")
            .drop("driver_id")
            .unionByName(waiting.read_batch(str(version - 1)))
        )
        stops = materialize(
            stops.join(
                *prefilter_stored_tables(stops, drivers.read()), "job_id", "left"
            ),
            scratch_dir,
        )
        waiting.append(stops.filter("driver_id IS NULL"), str(version))
        matched_totals = (
            stops.filter("driver_id IS NOT NULL")
            .groupBy("driver_id")
            .agg(*_build_work_time_aggs())
        )
        totals.merge(matched_totals, version, _build_work_time_aggs())


def _build_work_time_aggs() -> list[Column]:
    return [
        F.sum("num_stops").alias("num_stops"),
        total_seconds(col("total_seconds")).alias("total_seconds"),
        F.max("max_work_seconds").alias("max_work_seconds"),
    ]


def _raise_alerts(alerts: KeyedTable, speeding: DataFrame, version: int) -> None:
    with temp_dir(speeding.sparkSession) as scratch_dir:
        batch_alerts = materialize(
            speeding.groupBy(*_ALERT_KEY).agg(F.max("max_kmh").alias("max_kmh")),
            scratch_dir,
        )
        (stored_alerts,) = prefilter_stored_tables(
            batch_alerts, alerts.read().withColumnRenamed("max_kmh", "known_kmh")
        )
        upserts = batch_alerts.join(stored_alerts, _ALERT_KEY, "left").filter(
            "known_kmh IS NULL OR max_kmh > known_kmh"
        )
        alerts.update(upserts.drop("known_kmh"), version)
