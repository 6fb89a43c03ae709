"""Validate input lines and label each with the first of five checks that it fails, if any.

The checks are, in order: ``syntax`` (not exactly one JSON value), ``schema`` (not a trip), ``legs``
(not numbered 1..n, or too many), ``timings`` (times out of order) and ``loading`` (an empty truck
unloads at its first stop).
"""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import DataFrame

from tripledger.functions.json_values import is_leg_name
from tripledger.operators.parsing import select_with_pushdown_barrier, parse_trip
from tripledger.schemas import JOBS_SCHEMA, MAX_LEGS

TRIP_COLUMNS = (*JOBS_SCHEMA.names, "legs")

# The standard rules skip the timing check only for the drive that leaves this stop.
UNCHECKED_STOP = 1

# Unlike the parsed members, this list preserves duplicate keys from the raw JSON.
RAW_LEG_NAMES = f"filter(json_object_keys(line), name -> {is_leg_name('name')})"


class Rules(StrEnum):
    """Validation strictness level.

    ``STANDARD`` accepts dates without a time, coordinate values of any type, duplicate legs (the last is used)
    and any time for the drive that leaves the first stop. It flags a ``loading`` error but accepts the line.
    ``STRICT`` rejects all of these.
    """

    STANDARD = "standard"
    STRICT = "strict"


def error_type(rules: Rules) -> str:
    """Build a SQL expression over the ``parse_trip`` columns that returns the first failed check, or null."""
    invalid_schema = "NOT fits_format"
    invalid_legs = f"size(legs) > {MAX_LEGS} OR legs.leg != sequence(1, size(legs))"
    invalid_drive_times = "departure > get(arrivals, stop)"
    if rules == Rules.STRICT:
        invalid_schema += " OR has_bare_date OR NOT has_numeric_positions"
        invalid_legs += f" OR size({RAW_LEG_NAMES}) > size(legs)"
    else:
        invalid_drive_times += f" AND stop != {UNCHECKED_STOP}"
    return f"""CASE
        WHEN NOT is_json THEN 'syntax'
        WHEN {invalid_schema} THEN 'schema'
        WHEN {invalid_legs} THEN 'legs'
        WHEN get(departures, 0) > try_element_at(arrivals, -1) THEN 'timings'
        WHEN size(filter(departures, (departure, stop) -> {invalid_drive_times})) > 0 THEN 'timings'
        WHEN start_state = 'UNLOADED' AND get(legs, 0).type = 'UNLOAD' THEN 'loading'
    END"""


def is_good(rules: Rules, error_type: str = "error_type") -> str:
    """Build a SQL predicate that is true if a line with the given error type is accepted."""
    return (
        f"{error_type} IS NULL"
        if rules == Rules.STRICT
        else f"({error_type} IS NULL OR {error_type} = 'loading')"
    )


def validate_lines(
    lines: DataFrame, rules: Rules = Rules.STANDARD, values: Sequence[str] = ()
) -> DataFrame:
    """Add ``error_type`` and ``is_good`` to a batch or stream of lines.

    ``values`` lists additional ``parse_trip`` columns to include without parsing again.
    """
    validated = select_with_pushdown_barrier(
        parse_trip(lines),
        lines.columns,
        [f"{error_type(rules)} AS error_type", *values],
    )
    return validated.selectExpr("*", f"{is_good(rules)} AS is_good")


def parse_valid_trips(
    lines: DataFrame, values: Sequence[str] = TRIP_COLUMNS
) -> DataFrame:
    """Return the lines that pass standard validation, with their parsed values."""
    return (
        validate_lines(lines, Rules.STANDARD, values)
        .filter("is_good")
        .drop("error_type", "is_good")
    )


def with_outcome(lines: DataFrame) -> DataFrame:
    """Add ``outcome``: the error type under the standard rules, or ``ok``."""
    return validate_lines(lines).selectExpr(
        *lines.columns, "coalesce(error_type, 'ok') AS outcome"
    )
