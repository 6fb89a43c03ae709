"""Trip-level reports: summaries, exports, route optimisation and data quality checks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, expr, least, rint, when, zeroifnull

from tripledger.functions.clock import seconds_between
from tripledger.functions.geo import (
    JOB_END,
    JOB_START,
    STOP,
    Point,
    great_circle_km,
    has_gps_fix,
)
from tripledger.operators.export import serialise_trips
from tripledger.operators.outliers import score_outliers
from tripledger.operators.routes import (
    FIRST_STOP,
    LAST_STOP,
    distance_km_or_zero,
    aggregate_stops_by_job,
)
from tripledger.operators.segments import null_unless_measurable, build_segments
from tripledger.operators.stop_order import optimise_stop_orders
from tripledger.sources.warehouse import read_trips

# Over shorter distances, GPS drift and parking dominate the computed speed.
_MIN_KM_FOR_SPEED = 1.0


def trip_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per job with its stop counts, distance, and duration split into travel and work time."""
    jobs, legs = read_trips(spark, data_dir)
    duration = seconds_between("start_time", "end_time")
    return jobs.join(aggregate_stops_by_job(legs), "job_id", "left").select(
        "job_id",
        "driver_id",
        zeroifnull("num_stops").alias("num_stops"),
        zeroifnull("num_loads").alias("num_loads"),
        duration.alias("duration_seconds"),
        (rint((duration - col("work_seconds")) * 1e6) / 1e6).alias("travel_seconds"),
        "work_seconds",
        (
            distance_km_or_zero(JOB_START, FIRST_STOP)
            + col("km_between_stops")
            + distance_km_or_zero(LAST_STOP, JOB_END)
        ).alias("km"),
    )


def export_trip_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialise each stored trip that has legs as a trip line, for export or to replay unarchived trips.

    Writing the ``line`` column with ``write.text`` produces a directory that can be ingested again.
    """
    return serialise_trips(*read_trips(spark, data_dir))


def stop_order_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an optimised stop order, and the distance it would have saved, for every trip with known positions.

    A load and an unload always keep their original relative order.
    """
    return optimise_stop_orders(*read_trips(spark, data_dir)).withColumns(
        {
            "planned_order": array_join(
                col("planned_order").cast("array<string>"), ","
            ),
            "saved_km": col("driven_km") - col("planned_km"),
        }
    )


def stored_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incomplete or inconsistent stored trips; return one row per job and issue, with an occurrence count."""

    def indicator(condition: Column) -> Column:
        return when(condition, 1).otherwise(0).cast("long")

    jobs, legs = read_trips(spark, data_dir)
    has_job = col("start_time").isNotNull()
    num_negative_endpoint_segments = indicator(
        expr("first_arrive_time < start_time")
    ) + indicator(expr("end_time < last_leave_time"))
    issue_counts = {
        "no_legs": indicator(col("num_stops").isNull()),
        "no_job": indicator(~has_job),
        "leg_gap": indicator(expr("highest_leg != num_stops")),
        "empty_unload": indicator(expr("start_state = 'UNLOADED' AND unloads_first")),
        "negative_work": col("num_backward_stops"),
        "no_fix": zeroifnull("num_without_fix")
        + indicator(~has_gps_fix(JOB_START))
        + indicator(~has_gps_fix(JOB_END)),
        "negative_travel": when(
            has_job, col("num_backward_drives") + num_negative_endpoint_segments
        ),
    }
    return (
        jobs.join(aggregate_stops_by_job(legs), "job_id", "full")
        .select(
            "job_id", *(count.alias(issue) for issue, count in issue_counts.items())
        )
        .unpivot("job_id", list(issue_counts), "issue", "occurrences")
        .filter("occurrences > 0")
    )


def swapped_positions(
    spark: SparkSession, data_dir: str, reach_km: float = 300.0
) -> DataFrame:
    """Find stops whose latitude and longitude appear to be swapped, causing implausible distances and speeds.

    A stop is flagged if it lies more than ``reach_km`` from both endpoints of its job, but within that distance
    of either once its coordinates are swapped. Endpoints without a GPS fix are ignored.
    """

    def km_to_nearest_endpoint(stop: Point) -> Column:
        return least(
            *(
                when(has_gps_fix(endpoint), great_circle_km(endpoint, stop))
                for endpoint in (JOB_START, JOB_END)
            )
        )

    jobs, legs = read_trips(spark, data_dir)
    return (
        legs.join(jobs, "job_id")
        .withColumns(
            {
                "stored_km": km_to_nearest_endpoint(STOP),
                "swapped_km": km_to_nearest_endpoint(Point(STOP.y, STOP.x)),
            }
        )
        .filter((col("stored_km") > reach_km) & (col("swapped_km") <= reach_km))
        .select("leg_id", "job_id", "driver_id", *STOP, "stored_km", "swapped_km")
    )


def trip_anomaly_scores(
    spark: SparkSession, data_dir: str, threshold: float = 4.0
) -> DataFrame:
    """Compute each trip's anomaly score by comparing its route, speed and work time metrics with all trips.

    ``score`` is the number of robust standard deviations between the trip's most extreme metric and its
    typical value. ``measure`` names that metric, ``value`` and ``typical_value`` show the deviation, and
    ``is_anomalous`` flags scores above ``threshold``.
    """
    km = null_unless_measurable("km")
    kmh = when(km >= _MIN_KM_FOR_SPEED, col("kmh"))
    metrics = {
        "duration_seconds": seconds_between(F.min("start_time"), F.max("end_time")),
        "total_km": F.sum(km),
        "longest_drive_km": F.max(km),
        "highest_kmh": F.max(kmh),
        "lowest_kmh": F.min(kmh),
        "shortest_drive_seconds": F.min("travel_seconds"),
        "longest_stop_seconds": F.max("work_seconds"),
        "shortest_stop_seconds": F.min("work_seconds"),
    }
    trip_metrics = (
        build_segments(*read_trips(spark, data_dir), keep_empty_jobs=True)
        .groupBy("job_id", "driver_id")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
    )
    return score_outliers(trip_metrics, list(metrics)).withColumn(
        "is_anomalous", col("score") > threshold
    )
