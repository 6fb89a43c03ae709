"""Volume reports: job, stop and active driver counts over time."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_diff,
    desc,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    hour,
    lit,
    row_number,
    to_date,
    try_divide,
    when,
    xxhash64,
)

from tripledger.defaults import MONTH_DAYS, NUM_PEAK_HOURS, REPORT_DAY, WEEK_DAYS
from tripledger.operators.calendar import build_date_spine, explode_trailing_windows
from tripledger.operators.intervals import hourly_concurrency
from tripledger.sources.scratch import checkpoint
from tripledger.sources.warehouse import read_jobs, read_legs

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%.
_SKETCH_PRECISION = 14


def peak_hour_of_day(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DAY,
    look_backs: Sequence[int] = (WEEK_DAYS, MONTH_DAYS),
    limit: int = NUM_PEAK_HOURS,
) -> DataFrame:
    """Return the busiest hours of the day across each lookback window, with their share of that window's stops."""
    hourly_counts = (
        read_legs(spark, data_dir, since=today - timedelta(max(look_backs)))
        .withColumn("days", explode(lit(list(look_backs))))
        .filter(date_diff(lit(today), to_date("arrive_time")) <= col("days"))
        .groupBy("days", hour("arrive_time").alias("hour_of_day"))
        .agg(count("*").alias("num_legs"))
    )
    lookback_window = Window.partitionBy("days")
    return hourly_counts.select(
        "days",
        "hour_of_day",
        row_number()
        .over(lookback_window.orderBy(desc("num_legs"), "hour_of_day"))
        .alias("place"),
        "num_legs",
        (col("num_legs") / F.sum("num_legs").over(lookback_window)).alias("share"),
    ).filter(col("place") <= limit)


def job_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily job counts, with trailing 7-day and 30-day totals and the week-over-week ratio."""

    def count_jobs_in_window(offset: int, days: int) -> Column:
        return F.sum(
            when(col("age").between(offset, offset + days - 1), col("count")).otherwise(
                0
            )
        )

    daily_counts = checkpoint(
        read_jobs(spark, data_dir).groupBy(to_date("start_time").alias("sdate")).count()
    )
    trailing_totals = (
        explode_trailing_windows(daily_counts, MONTH_DAYS)
        .groupBy(col("last_day").alias("sdate"))
        .agg(
            count_jobs_in_window(0, 1).alias("num_jobs"),
            count_jobs_in_window(0, WEEK_DAYS).alias("jobs_7d"),
            count_jobs_in_window(0, MONTH_DAYS).alias("jobs_30d"),
            try_divide(
                count_jobs_in_window(0, WEEK_DAYS),
                count_jobs_in_window(WEEK_DAYS, WEEK_DAYS),
            ).alias("week_change"),
        )
    )
    return (
        build_date_spine(daily_counts)
        .join(trailing_totals, "sdate", "left")
        .fillna(0, ["num_jobs", "jobs_7d", "jobs_30d"])
    )


def jobs_in_progress_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of trips in progress and the peak concurrency for each calendar hour, for fleet sizing."""
    return hourly_concurrency(read_jobs(spark, data_dir))


def approx_active_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct driver counts for each date with jobs and its trailing 7-day and 30-day windows.

    Jobs are scanned once to build a HyperLogLog sketch per day; each window merges sketches, not raw driver ids.
    """

    def estimate_distinct_drivers(days: int) -> Column:
        merged = hll_union_agg(when(col("age") < days, col("sketch")))
        # Union the sketch with itself: the estimate of an unmerged sketch depends on the order of its updates.
        return hll_sketch_estimate(hll_union(merged, merged)).alias(f"drivers_{days}d")

    # Hash the ids first: sketches ignore empty strings, but an empty id still counts as a driver.
    sketch = hll_sketch_agg(xxhash64("driver_id"), _SKETCH_PRECISION)
    daily_sketches = (
        read_jobs(spark, data_dir)
        .groupBy(to_date("start_time").alias("sdate"))
        .agg(count("*").alias("jobs"), sketch.alias("sketch"))
    )
    return (
        explode_trailing_windows(daily_sketches, MONTH_DAYS)
        .groupBy(col("last_day").alias("sdate"))
        .agg(
            expr("sum(IF(age = 0, jobs, 0)) AS num_jobs"),
            *map(estimate_distinct_drivers, (1, WEEK_DAYS, MONTH_DAYS)),
        )
        .filter("num_jobs > 0")
    )
