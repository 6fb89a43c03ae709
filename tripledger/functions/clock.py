"""Arithmetic on timezone-naive timestamps (``timestamp_ntz``).

Unlike ``date_trunc``, these functions never convert to a timezone-aware timestamp, so results do not
depend on the session time zone or its daylight-saving gaps.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    hour,
    make_dt_interval,
    minute,
    rint,
    to_date,
    trunc,
)

SECONDS_PER_HOUR = 3600
_MICROS_PER_SECOND = 1e6


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including fractions; negative if ``end`` is earlier."""
    start, end = (F.col(col) if isinstance(col, str) else col for col in (start, end))
    return (end - start).cast("decimal(18, 6)").cast("double")


def total_seconds(seconds: Column) -> Column:
    """Sum durations as whole microseconds so that the result is independent of row order."""
    return F.sum(rint(seconds * _MICROS_PER_SECOND)) / _MICROS_PER_SECOND


def mean_seconds(seconds: Column) -> Column:
    """Average durations as whole microseconds so that equal means tie exactly when ranked."""
    return avg(rint(seconds * _MICROS_PER_SECOND)) / _MICROS_PER_SECOND


def hour_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the hour."""
    return _midnight(timestamp_col) + make_dt_interval(hours=hour(timestamp_col))


def minute_start(timestamp_col: str) -> Column:
    """Truncate a timestamp to the minute."""
    return _midnight(timestamp_col) + make_dt_interval(
        hours=hour(timestamp_col), mins=minute(timestamp_col)
    )


def week_start(timestamp_col: str) -> Column:
    """Return the Monday of the week containing the timestamp, as a date."""
    return trunc(to_date(timestamp_col), "week")


def _midnight(timestamp_col: str) -> Column:
    return to_date(timestamp_col).cast("timestamp_ntz")
