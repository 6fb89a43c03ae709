"""Trip-level aggregates. Legs are aggregated before joining to jobs, so the join shuffles one row per job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, when

from tripledger.functions.clock import total_seconds
from tripledger.functions.geo import STOP, Point, great_circle_km, has_gps_fix
from tripledger.operators.segments import (
    PREVIOUS_STOP,
    with_previous_stop,
    work_seconds,
)

FIRST_STOP = Point("first_xcoord", "first_ycoord")
LAST_STOP = Point("last_xcoord", "last_ycoord")


def distance_km_or_zero(a: Point, b: Point) -> Column:
    """Return the great-circle distance, or 0 if either position is missing or has no GPS fix."""
    return when(has_gps_fix(a) & has_gps_fix(b), great_circle_km(a, b)).otherwise(0.0)


def aggregate_stops_by_job(legs: DataFrame) -> DataFrame:
    """Aggregate stops and the segments between them by ``job_id``, including each job's first and last stop."""
    return (
        with_previous_stop(legs)
        .groupBy("job_id")
        .agg(
            expr("count(*) AS num_stops"),
            expr("count_if(type = 'LOAD') AS num_loads"),
            expr("max(leg) AS highest_leg"),
            expr("bool_or(leg = 1 AND type = 'UNLOAD') AS unloads_first"),
            expr("count_if(leave_time < arrive_time) AS num_backward_stops"),
            expr("count_if(arrive_time < previous_leave_time) AS num_backward_drives"),
            count_if(~has_gps_fix(STOP)).alias("num_without_fix"),
            total_seconds(work_seconds()).alias("work_seconds"),
            F.sum(distance_km_or_zero(PREVIOUS_STOP, STOP)).alias("km_between_stops"),
            expr("min_by(arrive_time, leg) AS first_arrive_time"),
            expr(f"min_by(xcoord, leg) AS {FIRST_STOP.x}"),
            expr(f"min_by(ycoord, leg) AS {FIRST_STOP.y}"),
            expr("max_by(leave_time, leg) AS last_leave_time"),
            expr(f"max_by(xcoord, leg) AS {LAST_STOP.x}"),
            expr(f"max_by(ycoord, leg) AS {LAST_STOP.y}"),
        )
    )
