"""Models that train on historical data and return holdout predictions alongside actual values for evaluation."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_diff,
    expr,
    floor,
    greatest,
    hour,
    lit,
    make_dt_interval,
    pmod,
    to_date,
    try_divide,
    when,
    zeroifnull,
)

from tripledger.defaults import FORECAST_START, TRAINING_END
from tripledger.functions.geo import CELLS_PER_DEGREE, STOP, grid_square
from tripledger.operators.durations import DurationModel
from tripledger.operators.segments import driver_stops, build_measurable_segments
from tripledger.sources.scratch import materialize, staged
from tripledger.sources.warehouse import read_legs, read_trips

# Approximate overhead of pulling out and parking, expressed as an equivalent driving distance.
_MANOEUVRING_KM = 1.0

_HOURS_PER_WEEK = 7 * 24


def travel_time_model(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Predict travel time from distance, hour and driver for segments arriving on or after ``training_end``."""
    segments = build_measurable_segments(*read_trips(spark, data_dir)).select(
        "job_id",
        "end_leg_id",
        "driver_id",
        col("travel_seconds").alias("actual_seconds"),
        (col("km") + _MANOEUVRING_KM).alias("size"),
        expr("floor(2 * log2(km + 0.1)) AS distance_band"),
        hour("depart_time").alias("hour"),
        _is_training(training_end),
    )
    predictions = _fit_and_predict(
        segments, [["distance_band"], ["hour"], ["driver_id"]]
    )
    return predictions.select(
        "job_id", "end_leg_id", "actual_seconds", "predicted_seconds"
    )


def work_time_model(
    spark: SparkSession, data_dir: str, training_end: date = TRAINING_END
) -> DataFrame:
    """Predict work time from stop type, location and driver for stops reached on or after ``training_end``."""
    stops = (
        driver_stops(*read_trips(spark, data_dir))
        .filter("leave_time > arrive_time")
        .select(
            "leg_id",
            "type",
            "driver_id",
            col("work_seconds").alias("actual_seconds"),
            lit(1.0).alias("size"),
            *grid_square(STOP, "cell", CELLS_PER_DEGREE),
            _is_training(training_end),
        )
    )
    predictions = _fit_and_predict(
        stops, [["type"], ["cell_x", "cell_y"], ["driver_id"]]
    )
    return predictions.select("leg_id", "actual_seconds", "predicted_seconds")


def hourly_stop_forecast(
    spark: SparkSession,
    data_dir: str,
    start: date = FORECAST_START,
    shape_half_life_weeks: float = 8.0,
    level_half_life_weeks: float = 1.5,
) -> DataFrame:
    """Forecast hourly stop counts for the week beginning at ``start``, using only the full history before it.

    Weekly seasonality (``shape``) is an exponentially weighted mean of all weeks with slow decay, to smooth
    noise. It is scaled to the ``level`` of a mean with fast decay, to track growth.
    """
    half_lives = {"shape": shape_half_life_weeks, "level": level_half_life_weeks}
    decay_factors = {name: 0.5 ** (1 / weeks) for name, weeks in half_lives.items()}
    offset, count = col("offset"), col("count")
    hourly_counts = (
        read_legs(spark, data_dir)
        .filter(
            col("arrive_time") < lit(start + timedelta(weeks=1)).cast("timestamp_ntz")
        )
        .groupBy(
            (
                date_diff(to_date("arrive_time"), lit(start)) * 24 + hour("arrive_time")
            ).alias("offset")
        )
        .count()
    )
    age_weeks = when(offset < 0, floor((-offset - 1) / _HOURS_PER_WEEK))
    slots = (
        hourly_counts.withColumn("slot", pmod(offset, lit(_HOURS_PER_WEEK)))
        .unionByName(
            spark.range(_HOURS_PER_WEEK).toDF("slot"), allowMissingColumns=True
        )
        .groupBy("slot")
        .agg(
            zeroifnull(F.sum(when(offset >= 0, count))).alias("actual_legs"),
            *(
                zeroifnull(F.sum(count * F.pow(decay, age_weeks))).alias(name)
                for name, decay in decay_factors.items()
            ),
            F.min(offset).alias("earliest"),
        )
    )
    # An unpartitioned window is safe here: only 168 rows remain, one per hour of the week.
    week_window = Window.partitionBy()
    num_weeks = greatest(
        floor((col("slot") - F.min("earliest").over(week_window)) / _HOURS_PER_WEEK),
        lit(1),
    )
    means = {
        name: col(name) * (1 - decay) / (1 - F.pow(decay, num_weeks))
        for name, decay in decay_factors.items()
    }
    growth_factor = try_divide(
        F.sum("level").over(week_window), F.sum("shape").over(week_window)
    )
    return slots.withColumns(means).select(
        (lit(start).cast("timestamp_ntz") + make_dt_interval(hours=col("slot"))).alias(
            "hour"
        ),
        "actual_legs",
        coalesce(col("shape") * growth_factor, lit(0.0)).alias("predicted_legs"),
    )


def _is_training(training_end: date) -> Column:
    return (to_date("arrive_time") < training_end).alias("is_training")


def _fit_and_predict(df: DataFrame, factors: list[list[str]]) -> DataFrame:
    with staged(df) as staged_df:
        return materialize(
            DurationModel.fit(staged_df.filter("is_training"), factors).predict(
                staged_df.filter("NOT is_training")
            )
        )
