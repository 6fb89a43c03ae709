"""Time interval operations on jobs: overlap counts, shift sessionisation and concurrency.

All three sweep over starts and ends in time order. None needs a self-join, and none sorts all jobs of a
driver or of an hour in a single task.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, greatest, lead, when

from tripledger.functions.clock import hour_start, minute_start
from tripledger.operators.skew import with_running_totals

_HOURS_PER_BLOCK = 1000


def count_overlaps(jobs: DataFrame) -> DataFrame:
    """For each job with a positive duration, count the same driver's overlapping jobs as ``num_overlaps``.

    This is the number of other jobs that start before it ends, minus those that have ended by its start.
    """
    # Ends sort before starts at the same timestamp, so back-to-back jobs do not count as overlapping.
    events = with_running_totals(
        _to_interval_events(jobs, "job_id", "driver_id"),
        keys=["driver_id"],
        order=["time", "starts", "job_id"],
        totals={"started": "starts", "ended": "ends"},
    )
    contribution = when(col("ends") == 1, col("started") - 1).otherwise(-col("ended"))
    return events.groupBy("job_id", "driver_id").agg(
        F.sum(contribution).alias("num_overlaps")
    )


def sessionise_shifts(jobs: DataFrame, max_gap: timedelta) -> DataFrame:
    """Sessionise each driver's jobs into shifts; a gap longer than ``max_gap`` starts a new shift.

    Jobs that start in the same time bucket of width ``max_gap`` always share a shift. They are
    pre-aggregated, so the window processes at most one row per bucket, even for a hot key.
    """
    if max_gap <= timedelta(0):
        raise ValueError("The break between shifts must be positive.")
    gap_sql = f"INTERVAL '{max_gap.total_seconds():.6f}' SECOND"
    bucket = expr(f"(start_time - TIMESTAMP_NTZ '0001-01-01') DIV {gap_sql} AS slot")
    buckets = jobs.groupBy("driver_id", bucket).agg(
        F.min("start_time").alias("shift_start"),
        F.max(greatest("start_time", "end_time")).alias("shift_end"),
        count("*").alias("num_jobs"),
    )
    window = Window.partitionBy("driver_id").orderBy("slot")
    return (
        buckets.withColumn(
            "busy_until",
            F.max("shift_end").over(window.rowsBetween(Window.unboundedPreceding, -1)),
        )
        .withColumn(
            "shift",
            expr(f"count_if(shift_start - busy_until > {gap_sql})").over(window),
        )
        .groupBy("driver_id", "shift")
        .agg(
            F.min("shift_start").alias("shift_start"),
            F.max("shift_end").alias("shift_end"),
            F.sum("num_jobs").alias("num_jobs"),
        )
        .drop("shift")
    )


def hourly_concurrency(jobs: DataFrame) -> DataFrame:
    """Return the active job count (``num_jobs``) and peak concurrency (``peak_jobs``) per calendar hour.

    Each period is summarised by the net change in running jobs and the maximum cumulative change within
    it. Timestamps are rolled up into minutes and minutes into hours. Only the hourly rows, whose count
    is bounded by the date range, are sorted globally.
    """
    deltas = (
        _to_interval_events(jobs)
        .groupBy("time")
        .agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
        .withColumn("on_the_hour", col("time") == hour_start("time"))
        .selectExpr(
            "time",
            "on_the_hour",
            "starts - ends AS net_change",
            "starts - ends AS highest_change",
            # A job that ends exactly on the hour is not active during that hour.
            "starts - IF(on_the_hour, ends, 0) AS joined",
        )
    )
    hourly_deltas = _roll_up(_roll_up(deltas, minute_start("time")), hour_start("time"))

    window = Window.orderBy("time")
    running_counts = hourly_deltas.withColumns(
        {
            "closing": F.sum("net_change").over(window),
            "next_time": lead("time").over(window),
        }
    ).selectExpr("*", "closing - net_change AS opening")
    peak_sql = "opening + IF(on_the_hour, highest_change, greatest(highest_change, 0))"
    # Forward-fill each hour's closing count up to the next start or end event.
    # A bad year can span millions of hours, so the single-partition window task only splits the gaps into blocks.
    return (
        running_counts.selectExpr(
            "*",
            "IF(closing > 0, (next_time - time) DIV INTERVAL 1 HOUR - 1, 0) AS last_step",
        )
        .selectExpr(
            "*", f"explode(sequence(0, last_step, {_HOURS_PER_BLOCK})) AS first_step"
        )
        .repartition(
            jobs.sparkSession.sparkContext.defaultParallelism, "time", "first_step"
        )
        .selectExpr(
            "*",
            f"explode(sequence(first_step, least(first_step + {_HOURS_PER_BLOCK - 1}, last_step))) step",
        )
        .selectExpr("*", "time + step * INTERVAL 1 HOUR AS hour")
        .selectExpr(
            "hour",
            "IF(hour = time, opening + joined, closing) AS num_jobs",
            f"IF(hour = time, {peak_sql}, closing) AS peak_jobs",
        )
        .filter("num_jobs > 0")
    )


def _to_interval_events(jobs: DataFrame, *passthrough_cols: str) -> DataFrame:
    return jobs.filter("end_time > start_time").selectExpr(
        *passthrough_cols,
        "stack(2, start_time, 1, 0, end_time, 0, 1) AS (time, starts, ends)",
    )


def _roll_up(deltas: DataFrame, period: Column) -> DataFrame:
    prior_change = F.sum("net_change").over(
        Window.partitionBy("period").orderBy("time")
    ) - col("net_change")
    return (
        deltas.withColumn("period", period)
        .withColumn("highest_change", prior_change + col("highest_change"))
        .groupBy("period")
        .agg(
            bool_or("on_the_hour").alias("on_the_hour"),
            F.sum("net_change").alias("net_change"),
            F.max("highest_change").alias("highest_change"),
            F.sum("joined").alias("joined"),
        )
        .withColumnRenamed("period", "time")
    )
