"""Metrics for the classic daily reports, computed over any input rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, count, desc, to_date, try_divide

from tripledger.functions.clock import hour_start, mean_seconds
from tripledger.operators.ranking import top_n


def rank_peak_hours(legs: DataFrame, limit: int) -> DataFrame:
    """Return the calendar hours with the most arrivals; ties go to the earlier hour."""
    return (
        legs.groupBy(hour_start("arrive_time").alias("hour"))
        .agg(count("*").alias("num_legs"))
        .select("hour", to_date("hour").alias("sdate"), "num_legs")
        .orderBy(desc("num_legs"), "hour")
        .limit(limit)
    )


def count_jobs_per_day(jobs: DataFrame) -> DataFrame:
    """Count jobs per start date, ordered by date."""
    by_day = jobs.groupBy(to_date("start_time").alias("sdate"))
    return by_day.agg(count("*").alias("jobs_per_day")).orderBy("sdate")


def aggregate_segments(classic_segments: DataFrame, *group_keys: str) -> DataFrame:
    """Compute the per-group aggregates for the travel reports. Spark prunes any that a report does not use."""
    return classic_segments.groupBy(*group_keys).agg(
        F.sum("minutes").alias("minutes"),
        F.sum("speed").alias("sum_of_speeds"),
        count("speed").alias("num_speeds"),
        mean_seconds(col("work_seconds")).alias("work_seconds"),
    )


def mean_work_time_by_driver(stops: DataFrame) -> DataFrame:
    """Return mean ``work_seconds`` per driver, like ``aggregate_segments`` without the cost of building segments."""
    return stops.groupBy("driver_id").agg(
        mean_seconds(col("work_seconds")).alias("work_seconds")
    )


def sum_travel_hours(totals: DataFrame) -> DataFrame:
    """Return the total travel hours as a single row. Summing whole minutes keeps the total exact."""
    return totals.agg((F.sum("minutes") / 60).alias("travel_hours"))


def mean_speed(totals: DataFrame) -> DataFrame:
    """Return the unweighted mean segment speed as a single row."""
    return totals.agg(
        try_divide(F.sum("sum_of_speeds"), F.sum("num_speeds")).alias("speed")
    )


def rank_by_work_time(
    driver_means: DataFrame, longest_first: bool, limit: int
) -> DataFrame:
    """Return the top or bottom ``limit`` drivers by mean ``work_seconds``."""
    return _top_n_drivers(
        driver_means.select("driver_id", "work_seconds"),
        "work_seconds",
        longest_first,
        limit,
    )


def rank_by_speed(
    driver_totals: DataFrame, fastest_first: bool, limit: int
) -> DataFrame:
    """Return the top or bottom ``limit`` drivers by mean speed, excluding drivers with no speed values."""
    mean_speeds = driver_totals.filter("num_speeds > 0").selectExpr(
        "driver_id", "sum_of_speeds / num_speeds AS speed"
    )
    return _top_n_drivers(mean_speeds, "speed", fastest_first, limit)


def filter_speeding_segments(
    classic_segments: DataFrame, threshold: float
) -> DataFrame:
    """Return the segments whose speed is strictly above ``threshold``, in coordinate units per hour."""
    speeding_segments = classic_segments.filter(col("speed") > threshold)
    return speeding_segments.select("job_id", "leg", "end_leg_id", "driver_id", "speed")


def _top_n_drivers(
    driver_metrics: DataFrame, metric_col: str, descending: bool, limit: int
) -> DataFrame:
    return top_n(
        driver_metrics,
        [desc(metric_col) if descending else asc(metric_col), "driver_id"],
        limit,
    )
