"""Truck speed reports, computed over the segments between consecutive points of each trip.

Apart from ``trip_segments``, these reports exclude segments with a non-positive duration or an endpoint at
(0, 0). Segments are assigned to a day and hour by arrival time.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    hour,
    percentile_approx,
    to_date,
    when,
)

from tripledger.defaults import LEADERBOARD_SIZE, SPEED_LIMIT_KMH
from tripledger.functions.clock import hour_start
from tripledger.operators.quantiles import staged_exact_quantiles
from tripledger.operators.ranking import rank_best_and_worst
from tripledger.operators.segments import build_measurable_segments, build_segments
from tripledger.sources.warehouse import read_trips

# The relative rank error of an approximate percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000


def trip_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every trip segment with its duration, distance and speed."""
    time_columns = ("depart_time", "arrive_time", "travel_seconds")
    return build_segments(*read_trips(spark, data_dir)).select(
        "job_id", "end_leg_id", "driver_id", *time_columns, "dist", "km", "speed", "kmh"
    )


def avg_speed_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean speed for each calendar day, in coordinate units per hour."""
    return _mean_speeds(spark, data_dir, to_date("arrive_time").alias("sdate"))


def avg_speed_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean speed for each calendar hour, in coordinate units per hour."""
    return _mean_speeds(spark, data_dir, hour_start("arrive_time").alias("hour"))


def daily_speed_leaders(
    spark: SparkSession, data_dir: str, limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Rank each day's fastest (``best``) and slowest (``worst``) drivers by mean speed."""
    mean_speeds = _mean_speeds(
        spark, data_dir, to_date("arrive_time").alias("sdate"), col("driver_id")
    )
    return rank_best_and_worst(
        mean_speeds, "speed", highest_is_best=True, limit=limit, per=["sdate"]
    )


def median_speed_leaders(
    spark: SparkSession, data_dir: str, limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Rank the fastest and slowest drivers by exact median speed, which is robust to GPS outliers."""
    speeds = build_measurable_segments(*read_trips(spark, data_dir)).select(
        "driver_id", "speed"
    )
    median_speeds = staged_exact_quantiles(
        speeds,
        ["driver_id"],
        "speed",
        {"median_speed": 0.5},
        also=[count("*").alias("num_segments")],
    ).select("driver_id", "median_speed", "num_segments")
    return rank_best_and_worst(
        median_speeds, "median_speed", highest_is_best=True, limit=limit
    )


def speeding_drivers_80kmh(
    spark: SparkSession, data_dir: str, limit_kmh: float = SPEED_LIMIT_KMH
) -> DataFrame:
    """Return drivers who exceeded the speed limit, with their violation count, top speed and first violation time."""
    is_speeding = col("kmh") > limit_kmh
    return (
        build_measurable_segments(*read_trips(spark, data_dir))
        .groupBy("driver_id")
        .agg(
            count_if(is_speeding).alias("num_speeding"),
            count("*").alias("num_segments"),
            F.max("kmh").alias("max_kmh"),
            F.min(when(is_speeding, col("arrive_time"))).alias("first_time"),
        )
        .filter("num_speeding > 0")
    )


def approx_speed_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentile speeds in km/h for each hour of the day."""
    return (
        build_measurable_segments(*read_trips(spark, data_dir))
        .groupBy(hour("arrive_time").alias("hour_of_day"))
        .agg(
            count("*").alias("num_segments"),
            percentile_approx("kmh", [0.5, 0.9, 0.99], _PERCENTILE_ACCURACY).alias(
                "kmh"
            ),
        )
        .selectExpr(
            "hour_of_day",
            "num_segments",
            "kmh[0] AS p50_kmh",
            "kmh[1] AS p90_kmh",
            "kmh[2] AS p99_kmh",
        )
    )


def _mean_speeds(spark: SparkSession, data_dir: str, *keys: Column) -> DataFrame:
    grouped = build_measurable_segments(*read_trips(spark, data_dir)).groupBy(*keys)
    return grouped.agg(avg("speed").alias("speed"), count("*").alias("num_segments"))
