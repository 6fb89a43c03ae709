"""Split trips into driving segments, the input to every distance, speed and travel time report.

Segments are built with one window over each job's legs and one join. Both are keyed by ``job_id``, so each
table is shuffled once. A job has at most 20 legs, so there are no hot keys.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lag, lead, when

from tripledger.functions.clock import SECONDS_PER_HOUR, seconds_between
from tripledger.functions.geo import (
    STOP,
    Point,
    great_circle_km,
    has_gps_fix,
    planar_distance,
)
from tripledger.operators.validation import parse_valid_trips
from tripledger.schemas import END_OF_JOB

ORIGIN = Point("from_xcoord", "from_ycoord")
DESTINATION = Point("to_xcoord", "to_ycoord")
PREVIOUS_STOP = Point("previous_xcoord", "previous_ycoord")


def work_seconds() -> Column:
    """Return the dwell time at a leg's stop, in seconds."""
    return seconds_between("arrive_time", "leave_time")


def null_unless_measurable(column: str) -> Column:
    """Return a column of the ``build_segments`` output, or null where the segment's speed is not measurable."""
    return when(col("is_measurable"), col(column))


def driver_stops(
    jobs: DataFrame, legs: DataFrame, keep_empty_jobs: bool = False
) -> DataFrame:
    """Join legs to their jobs and add ``work_seconds``, dropping orphaned legs."""
    join_type = "right" if keep_empty_jobs else "inner"
    return legs.withColumn("work_seconds", work_seconds()).join(
        jobs, "job_id", join_type
    )


def with_previous_stop(legs: DataFrame) -> DataFrame:
    """Add the previous leg's departure time and coordinates, and an ``is_last`` flag for each job's final leg."""
    window = Window.partitionBy("job_id").orderBy("leg")
    return legs.select(
        "*",
        lag("leave_time").over(window).alias("previous_leave_time"),
        lag("xcoord").over(window).alias(PREVIOUS_STOP.x),
        lag("ycoord").over(window).alias(PREVIOUS_STOP.y),
        lead("leg").over(window).isNull().alias("is_last"),
    )


def build_segments(
    jobs: DataFrame, legs: DataFrame, keep_empty_jobs: bool = False
) -> DataFrame:
    """Build the n + 1 segments of each job with n legs, from its start through its stops to its end.

    ``speed`` (coordinate units per hour) and ``kmh`` are null unless the segment has a positive duration.
    ``is_measurable`` also requires a GPS fix at both endpoints. ``work_seconds`` is the dwell time at the
    destination stop, and null for the last segment.

    A job without legs has no segments. With ``keep_empty_jobs`` it gets one from its start to a null
    destination, so that counting the rows flagged ``from_start`` counts all jobs.
    """
    stops = driver_stops(jobs, with_previous_stop(legs), keep_empty_jobs)
    return _with_speeds(
        _explode_segments(
            stops, leaves_start="previous_leave_time IS NULL", reaches_end="is_last"
        )
    )


def build_measurable_segments(jobs: DataFrame, legs: DataFrame) -> DataFrame:
    """Build the segments with a measurable speed: a positive duration and neither endpoint at (0, 0)."""
    return build_segments(jobs, legs).filter("is_measurable")


def build_classic_segments(jobs: DataFrame, legs: DataFrame) -> DataFrame:
    """Build segments for the classic speed reports, using the legacy logic to keep their figures comparable.

    This differs from ``build_segments`` in three ways. Every leg, not only the last, has a segment to the job's
    end. Only leg 1 has a segment from the job's start. And ``hours`` is truncated to whole ``minutes``,
    so ``speed`` is null for durations under a minute and negative if arrival precedes departure.
    """
    return (
        _explode_segments(
            driver_stops(jobs, with_previous_stop(legs)),
            leaves_start="leg = 1",
            reaches_end="true",
        )
        .selectExpr("*", "CAST(travel_seconds AS BIGINT) DIV 60 AS minutes")
        .selectExpr(
            "*", "minutes / 60 AS hours", "try_divide(dist, minutes / 60) AS speed"
        )
    )


def build_segments_from_lines(lines: DataFrame) -> DataFrame:
    """Build segments directly from valid raw lines. Needs no shuffle, so it also supports streaming.

    Timestamps are compared in UTC here, since the offsets are still available. Segments with a
    non-numeric coordinate are dropped.
    """
    coord_array_exprs = [
        f"concat(array(start_{axis}), legs.{axis}, array(end_{axis})) AS {axis}s"
        for axis in STOP
    ]
    segments = (
        parse_valid_trips(
            lines, ["job_id", "driver_id", "departures", "arrivals", *coord_array_exprs]
        )
        .selectExpr("*", "posexplode(departures) AS (stop, depart_time)")
        .selectExpr(
            "job_id",
            "driver_id",
            f"IF(stop + 1 = size(arrivals), {END_OF_JOB}, stop + 1) AS end_leg_id",
            "depart_time",
            f"get(xcoords, stop) AS {ORIGIN.x}",
            f"get(ycoords, stop) AS {ORIGIN.y}",
            "get(arrivals, stop) AS arrive_time",
            f"get(xcoords, stop + 1) AS {DESTINATION.x}",
            f"get(ycoords, stop + 1) AS {DESTINATION.y}",
        )
        .dropna(subset=[*ORIGIN, *DESTINATION])
    )
    return _with_speeds(_with_time_and_distance(segments))


def _explode_segments(
    stops: DataFrame, leaves_start: str, reaches_end: str
) -> DataFrame:
    """Explode each leg into its inbound segment and, where ``reaches_end`` is true, a segment to the job's end."""

    def departure_sql(stop_col: str, start_col: str) -> str:
        return f"CASE WHEN to_end THEN {stop_col} WHEN {leaves_start} THEN {start_col} ELSE previous_{stop_col} END"

    return _with_time_and_distance(
        stops.selectExpr(
            "*",
            f"explode(IF({reaches_end}, array(false, true), array(false))) AS to_end",
        ).selectExpr(
            "job_id",
            "driver_id",
            "start_time",
            "end_time",
            "start_state",
            "end_state",
            "leg",
            f"IF(to_end, {END_OF_JOB}, leg) AS end_leg_id",
            f"NOT to_end AND {leaves_start} AS from_start",
            "to_end",
            f"{departure_sql('leave_time', 'start_time')} AS depart_time",
            f"{departure_sql('xcoord', 'start_xcoord')} AS {ORIGIN.x}",
            f"{departure_sql('ycoord', 'start_ycoord')} AS {ORIGIN.y}",
            "IF(to_end, end_time, arrive_time) AS arrive_time",
            f"IF(to_end, end_xcoord, xcoord) AS {DESTINATION.x}",
            f"IF(to_end, end_ycoord, ycoord) AS {DESTINATION.y}",
            "IF(to_end, NULL, work_seconds) AS work_seconds",
        )
    )


def _with_time_and_distance(segments: DataFrame) -> DataFrame:
    return segments.withColumns(
        {
            "travel_seconds": seconds_between("depart_time", "arrive_time"),
            "dist": planar_distance(ORIGIN, DESTINATION),
        }
    )


def _with_speeds(segments: DataFrame) -> DataFrame:
    has_positive_duration = col("arrive_time") > col("depart_time")
    hours = when(has_positive_duration, col("travel_seconds") / SECONDS_PER_HOUR)
    return segments.withColumn("km", great_circle_km(ORIGIN, DESTINATION)).withColumns(
        {
            "speed": col("dist") / hours,
            "kmh": col("km") / hours,
            "is_measurable": has_positive_duration
            & has_gps_fix(ORIGIN)
            & has_gps_fix(DESTINATION),
        }
    )
