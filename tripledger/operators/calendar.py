"""Trailing date windows. They operate on daily aggregates, so cost scales with the date range, not the data volume."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import date_add, explode, lit, sequence


def explode_trailing_windows(daily_totals: DataFrame, window_days: int) -> DataFrame:
    """Explode each ``sdate`` row into one row per trailing ``window_days``-day window that contains it.

    ``last_day`` is the window's end date, and ``age`` is the number of days from ``sdate`` to ``last_day``.
    """
    exploded = daily_totals.withColumn(
        "age", explode(sequence(lit(0), lit(window_days - 1)))
    )
    return exploded.withColumn("last_day", date_add("sdate", "age"))


def build_date_spine(daily_totals: DataFrame) -> DataFrame:
    """Return every date from the earliest to the latest ``sdate``, with no gaps."""
    date_range = daily_totals.agg(
        sequence(F.min("sdate"), F.max("sdate")).alias("dates")
    )
    return date_range.select(explode("dates").alias("sdate"))
