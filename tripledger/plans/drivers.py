"""Driver reports: work time at stops, distance, shifts and shared account detection.

A shared account can hold a large share of all trips and skew ``driver_id``, so every report either
pre-aggregates before shuffling by driver or uses skew-aware operators.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    expr,
    first,
    lit,
    lower,
    percentile_approx,
    to_date,
    trim,
    try_divide,
    when,
)

from tripledger.defaults import LEADERBOARD_SIZE, SPEED_LIMIT_KMH
from tripledger.functions.clock import (
    SECONDS_PER_HOUR,
    mean_seconds,
    seconds_between,
    week_start,
)
from tripledger.functions.geo import (
    JOB_END,
    JOB_START,
    Point,
    great_circle_km,
    has_gps_fix,
)
from tripledger.operators.intervals import count_overlaps, sessionise_shifts
from tripledger.operators.quantiles import exact_quantiles, staged_exact_quantiles
from tripledger.operators.ranking import rank_best_and_worst
from tripledger.operators.segments import (
    driver_stops,
    null_unless_measurable,
    build_measurable_segments,
    build_segments,
)
from tripledger.operators.skew import with_previous_row
from tripledger.sources.scratch import materialize, staged
from tripledger.sources.warehouse import read_jobs, read_trips

# The relative rank error of an approximate median is at most 1 / accuracy.
_MEDIAN_ACCURACY = 500


def median_work_time_leaders(
    spark: SparkSession, data_dir: str, limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Rank the fastest (``best``) and slowest (``worst``) drivers by exact median work time per stop."""
    stops = driver_stops(*read_trips(spark, data_dir)).select(
        "driver_id", "work_seconds"
    )
    medians = staged_exact_quantiles(
        stops,
        ["driver_id"],
        "work_seconds",
        {"median_seconds": 0.5},
        also=[count("*").alias("num_stops")],
    ).select("driver_id", "median_seconds", "num_stops")
    return rank_best_and_worst(
        medians, "median_seconds", highest_is_best=False, limit=limit
    )


def daily_work_time_leaders(
    spark: SparkSession, data_dir: str, limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Rank each day's fastest (``best``) and slowest (``worst``) drivers by mean work time per stop."""
    means = (
        driver_stops(*read_trips(spark, data_dir))
        .groupBy(to_date("arrive_time").alias("sdate"), "driver_id")
        .agg(
            mean_seconds(col("work_seconds")).alias("work_seconds"),
            count("*").alias("num_stops"),
        )
    )
    return rank_best_and_worst(
        means, "work_seconds", highest_is_best=False, limit=limit, per=["sdate"]
    )


def driver_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's job count, stop count, mean work time and mean speed in coordinate units per hour."""
    return (
        build_segments(*read_trips(spark, data_dir), keep_empty_jobs=True)
        .groupBy("driver_id")
        .agg(
            count_if("from_start").alias("num_jobs"),
            count("work_seconds").alias("num_stops"),
            mean_seconds(col("work_seconds")).alias("work_seconds"),
            avg(null_unless_measurable("speed")).alias("speed"),
        )
    )


def driver_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each driver's exact median work time and exact median speed in coordinate units per hour."""
    segments = build_segments(*read_trips(spark, data_dir))

    def compute_medians(df: DataFrame, column: str, count_alias: str) -> DataFrame:
        return exact_quantiles(
            df,
            ["driver_id"],
            column,
            {f"median_{column}": 0.5},
            [count(column).alias(count_alias)],
        )

    with staged(
        segments.select(
            "driver_id", "work_seconds", null_unless_measurable("speed").alias("speed")
        )
    ) as metrics:
        work = compute_medians(metrics, "work_seconds", "num_stops")
        speed = compute_medians(metrics, "speed", "num_segments")
        return materialize(work.join(speed, "driver_id"))


def approx_driver_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``driver_medians`` in a single pass using bounded-size quantile sketches."""
    speed = null_unless_measurable("speed")
    return (
        build_segments(*read_trips(spark, data_dir))
        .groupBy("driver_id")
        .agg(
            count("work_seconds").alias("num_stops"),
            count(speed).alias("num_segments"),
            percentile_approx("work_seconds", 0.5, _MEDIAN_ACCURACY).alias(
                "median_work_seconds"
            ),
            percentile_approx(speed, 0.5, _MEDIAN_ACCURACY).alias("median_speed"),
        )
    )


def driver_scorecard(
    spark: SparkSession, data_dir: str, limit_kmh: float = SPEED_LIMIT_KMH
) -> DataFrame:
    """Aggregate volume, work time, distance, speed and speeding by driver and job start week."""
    segments = build_segments(
        *read_trips(spark, data_dir), keep_empty_jobs=True
    ).select(
        "driver_id",
        week_start("start_time").alias("week_start"),
        "from_start",
        "work_seconds",
        null_unless_measurable("km").alias("km"),
        null_unless_measurable("travel_seconds").alias("travel_seconds"),
        (null_unless_measurable("kmh") > limit_kmh).alias("is_speeding"),
    )
    extra_aggs = [
        count_if("from_start").alias("num_jobs"),
        count("work_seconds").alias("num_stops"),
        coalesce(F.sum("km"), lit(0.0)).alias("km"),
        (F.sum("km") / (F.sum("travel_seconds") / SECONDS_PER_HOUR)).alias("kmh"),
        count_if("is_speeding").alias("num_speeding"),
    ]
    keys = ["driver_id", "week_start"]
    return staged_exact_quantiles(
        segments, keys, "work_seconds", {"median_work_seconds": 0.5}, also=extra_aggs
    ).select(
        *keys,
        "num_jobs",
        "num_stops",
        "median_work_seconds",
        "km",
        "kmh",
        "num_speeding",
    )


def empty_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distance each driver travels unloaded before a job's first stop or after its last."""
    is_empty = (
        "from_start AND start_state = 'UNLOADED' OR to_end AND end_state = 'UNLOADED'"
    )
    return (
        build_measurable_segments(*read_trips(spark, data_dir))
        .groupBy("driver_id")
        .agg(
            F.sum("km").alias("total_km"),
            expr(f"sum(IF({is_empty}, km, 0)) AS empty_km"),
        )
        .withColumn("empty_share", try_divide("empty_km", "total_km"))
    )


def between_job_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the unreported idle time, distance and cargo change between a driver's consecutive jobs.

    ``km`` and ``kmh`` are null if either position has no GPS fix. ``kmh`` is also null if the idle time
    is not positive.
    """
    jobs = with_previous_row(
        read_jobs(spark, data_dir), ["driver_id"], ["start_time", "end_time", "job_id"]
    )
    previous_end = Point(*(f"previous.{axis}" for axis in JOB_END))
    idle_seconds = seconds_between("previous.end_time", "start_time")
    km = when(
        has_gps_fix(previous_end) & has_gps_fix(JOB_START),
        great_circle_km(previous_end, JOB_START),
    )
    return jobs.filter("previous IS NOT NULL").select(
        "job_id",
        col("previous.job_id").alias("prev_job_id"),
        "driver_id",
        idle_seconds.alias("idle_seconds"),
        km.alias("km"),
        when(idle_seconds > 0, km / (idle_seconds / SECONDS_PER_HOUR)).alias("kmh"),
        expr("start_state != previous.end_state AS cargo_changed"),
    )


def driver_job_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlapping jobs for the same driver, which suggest a shared account or an incorrect clock."""
    return count_overlaps(read_jobs(spark, data_dir)).filter("num_overlaps > 0")


def driver_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find driver IDs that differ from the canonical ID only by case or leading and trailing spaces.

    These variants split one driver's metrics across IDs. The canonical ID, ``usual_id``, is the spelling
    with the most jobs, with ties broken by the smallest ID.
    """
    id_window = Window.partitionBy(lower(trim("driver_id"))).orderBy(
        desc("num_jobs"), "driver_id"
    )
    return (
        read_jobs(spark, data_dir)
        .groupBy("driver_id")
        .agg(count("*").alias("num_jobs"))
        .withColumns(
            {
                "usual_id": first("driver_id").over(id_window),
                "usual_num_jobs": first("num_jobs").over(id_window),
            }
        )
        .filter("driver_id != usual_id")
    )


def driver_shifts(
    spark: SparkSession, data_dir: str, break_hours: float = 2.0
) -> DataFrame:
    """Sessionise each driver's jobs into shifts, splitting on gaps longer than ``break_hours``."""
    return sessionise_shifts(read_jobs(spark, data_dir), timedelta(hours=break_hours))
