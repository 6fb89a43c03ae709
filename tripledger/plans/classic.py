"""The eleven classic daily reports and the job that publishes them together.

The speed reports here use ``build_classic_segments`` so that their figures remain comparable with historical
results. ``tripledger.plans.speed`` measures speed over the segments actually driven.
"""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tripledger.concurrency import run_concurrently
from tripledger.defaults import (
    CLASSIC_SPEED_THRESHOLD,
    MONTH_DAYS,
    LEADERBOARD_SIZE,
    NUM_PEAK_HOURS,
    REPORT_DAY,
    WEEK_DAYS,
)
from tripledger.operators import classic
from tripledger.operators.audits import count_table_rows
from tripledger.operators.segments import build_classic_segments, driver_stops
from tripledger.sources import files, scratch
from tripledger.sources.warehouse import read_jobs, read_legs, read_trips


def peak_hours(
    spark: SparkSession,
    data_dir: str,
    days: int,
    today: date = REPORT_DAY,
    limit: int = NUM_PEAK_HOURS,
) -> DataFrame:
    """Return the busiest calendar hours since ``days`` days before ``today``, including future-dated stops."""
    return classic.rank_peak_hours(
        read_legs(spark, data_dir, since=today - timedelta(days)), limit
    )


def peak_hours_7d(
    spark: SparkSession, data_dir: str, today: date = REPORT_DAY
) -> DataFrame:
    """Return the five busiest calendar hours of the past week."""
    return peak_hours(spark, data_dir, WEEK_DAYS, today)


def peak_hours_30d(
    spark: SparkSession, data_dir: str, today: date = REPORT_DAY
) -> DataFrame:
    """Return the five busiest calendar hours of the past 30 days."""
    return peak_hours(spark, data_dir, MONTH_DAYS, today)


def jobs_per_day(
    spark: SparkSession, data_dir: str, days: int, today: date = REPORT_DAY
) -> DataFrame:
    """Count jobs per start date since ``days`` days before ``today``, including future-dated jobs."""
    return classic.count_jobs_per_day(
        read_jobs(spark, data_dir, since=today - timedelta(days))
    )


def jobs_per_day_7d(
    spark: SparkSession, data_dir: str, today: date = REPORT_DAY
) -> DataFrame:
    """Count jobs per day over the past week."""
    return jobs_per_day(spark, data_dir, WEEK_DAYS, today)


def jobs_per_day_30d(
    spark: SparkSession, data_dir: str, today: date = REPORT_DAY
) -> DataFrame:
    """Count jobs per day over the past 30 days."""
    return jobs_per_day(spark, data_dir, MONTH_DAYS, today)


def trip_segments_as_coded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the segments used by the classic speed reports: two per leg, to its stop and from there to the job end."""
    return build_classic_segments(*read_trips(spark, data_dir)).select(
        "job_id", "leg", "end_leg_id", "driver_id", "dist", "travel_seconds", "hours"
    )


def total_travel_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total travel hours of all classic segments."""
    return classic.sum_travel_hours(_read_segment_totals(spark, data_dir))


def avg_speed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean speed of all classic segments, in coordinate units per hour."""
    return classic.mean_speed(_read_segment_totals(spark, data_dir))


def work_time_best10(
    spark: SparkSession, data_dir: str, limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the drivers with the shortest mean work time per stop."""
    return classic.rank_by_work_time(
        _read_work_time_means(spark, data_dir), longest_first=False, limit=limit
    )


def work_time_worst10(
    spark: SparkSession, data_dir: str, limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the drivers with the longest mean work time per stop."""
    return classic.rank_by_work_time(
        _read_work_time_means(spark, data_dir), longest_first=True, limit=limit
    )


def speed_best10(
    spark: SparkSession, data_dir: str, limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the fastest drivers by the mean speed of their classic segments."""
    return classic.rank_by_speed(
        _read_segment_totals(spark, data_dir, "driver_id"),
        fastest_first=True,
        limit=limit,
    )


def speed_worst10(
    spark: SparkSession, data_dir: str, limit: int = LEADERBOARD_SIZE
) -> DataFrame:
    """Return the slowest drivers by the mean speed of their classic segments."""
    return classic.rank_by_speed(
        _read_segment_totals(spark, data_dir, "driver_id"),
        fastest_first=False,
        limit=limit,
    )


def speeding_segments(
    spark: SparkSession, data_dir: str, threshold: float = CLASSIC_SPEED_THRESHOLD
) -> DataFrame:
    """Return each classic segment faster than ``threshold``, in coordinate units per hour, with its driver."""
    return classic.filter_speeding_segments(
        build_classic_segments(*read_trips(spark, data_dir)), threshold
    )


def publish_reports(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DAY,
    output_dir: str | None = None,
) -> DataFrame:
    """Write all eleven classic reports for a day and return the row count of each.

    Each report is written to ``<output_dir>/<report>/as_of=<today>``, overwriting only that partition.
    The reports run concurrently, and the six on travel hours, speeds and work times share one pass.
    """
    output_dir = output_dir or scratch.new_scratch_path(spark)
    segments = build_classic_segments(*read_trips(spark, data_dir))

    def publish(name: str, report: DataFrame) -> DataFrame:
        report_dir = files.join(output_dir, name)
        partition = f"as_of={today.isoformat()}"
        with files.replacing(spark, report_dir, partition) as staging_path:
            report.write.parquet(staging_path)
        return spark.read.schema(report.schema).parquet(
            files.escape_glob(files.join(report_dir, partition))
        )

    def publish_all(**reports: DataFrame) -> dict[str, DataFrame]:
        published = run_concurrently(
            spark, *(partial(publish, *item) for item in reports.items())
        )
        return dict(zip(reports, published, strict=True))

    def publish_from_tables() -> dict[str, DataFrame]:
        return publish_all(
            peak_hours_7d=peak_hours_7d(spark, data_dir, today),
            jobs_per_day_7d=jobs_per_day_7d(spark, data_dir, today),
            peak_hours_30d=peak_hours_30d(spark, data_dir, today),
            jobs_per_day_30d=jobs_per_day_30d(spark, data_dir, today),
            speeding_segments=classic.filter_speeding_segments(
                segments, CLASSIC_SPEED_THRESHOLD
            ),
        )

    def publish_from_driver_totals() -> dict[str, DataFrame]:
        driver_totals = scratch.checkpoint(
            classic.aggregate_segments(segments, "driver_id")
        )
        return publish_all(
            total_travel_hours=classic.sum_travel_hours(driver_totals),
            avg_speed=classic.mean_speed(driver_totals),
            work_time_best10=classic.rank_by_work_time(
                driver_totals, longest_first=False, limit=LEADERBOARD_SIZE
            ),
            work_time_worst10=classic.rank_by_work_time(
                driver_totals, longest_first=True, limit=LEADERBOARD_SIZE
            ),
            speed_best10=classic.rank_by_speed(
                driver_totals, fastest_first=True, limit=LEADERBOARD_SIZE
            ),
            speed_worst10=classic.rank_by_speed(
                driver_totals, fastest_first=False, limit=LEADERBOARD_SIZE
            ),
        )

    totals_reports, table_reports = run_concurrently(
        spark, publish_from_driver_totals, publish_from_tables
    )
    return count_table_rows(totals_reports | table_reports, "report").select(
        "report", lit(today).alias("as_of"), "num_rows"
    )


def _read_segment_totals(spark: SparkSession, data_dir: str, *keys: str) -> DataFrame:
    return classic.aggregate_segments(
        build_classic_segments(*read_trips(spark, data_dir)), *keys
    )


def _read_work_time_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return classic.mean_work_time_by_driver(driver_stops(*read_trips(spark, data_dir)))
