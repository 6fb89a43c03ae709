"""Serialise table rows back to JSON trip lines (the inverse of parsing)."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tripledger.functions.geo import JOB_END, JOB_START, STOP, Point


def serialise_trips(jobs: DataFrame, legs: DataFrame) -> DataFrame:
    """Return a canonical JSON ``line`` for each ``job_id`` that has legs, preserving all values exactly."""
    stop_sql = _join_json_members(
        _time("arrive_time"),
        _json_string_member("type"),
        _time("leave_time"),
        _json_coordinate_member("coordinate", STOP),
    )
    leg_struct_sql = (
        f"""struct(leg, concat('"leg_', leg, '":{{', {stop_sql}, '}}') AS text)"""
    )
    stops = legs.groupBy("job_id").agg(
        expr(f"sort_array(collect_list({leg_struct_sql})).text AS stops")
    )

    # Only the ids can contain characters that need escaping.
    ids_sql = "btrim(to_json(struct(job_id, driver_id)), '{}')"
    start_members = (
        _time("start_time"),
        _json_string_member("start_state"),
        _json_coordinate_member("start_coordinate", JOB_START),
    )
    end_members = (
        _time("end_time"),
        _json_string_member("end_state"),
        _json_coordinate_member("end_coordinate", JOB_END),
    )
    line_sql = f"concat('{{', {_join_json_members(ids_sql, *start_members, 'stops', *end_members)}, '}}')"
    return jobs.join(stops, "job_id").selectExpr("job_id", f"{line_sql} AS line")


def _join_json_members(*member_exprs: str) -> str:
    return f"concat_ws(',', {', '.join(member_exprs)})"


def _json_string_member(column: str) -> str:
    return f"""concat('"{column}":"', {column}, '"')"""


def _time(column: str) -> str:
    return f"""concat('"{column}":"', replace(STRING({column}), ' ', 'T'), '"')"""


def _json_coordinate_member(name: str, point: Point) -> str:
    return f"""concat('"{name}":[', {point.x}, ',', {point.y}, ']')"""
