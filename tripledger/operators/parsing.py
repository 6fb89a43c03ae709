"""Parse raw lines into typed trips, with at most one JSON parse per line and no shuffle.

Legs have dynamic keys (``leg_1``, ``leg_2``, ...) and any value may have the wrong type, so each
line is parsed into a ``VARIANT`` rather than against a fixed schema. Lines in the canonical format
take a fast path that skips JSON parsing; see ``tripledger.functions.usual_lines``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tripledger.functions import usual_lines
from tripledger.functions.json_values import (
    as_array,
    as_number,
    as_object,
    as_string,
    as_text,
    parse_local_timestamp,
    to_utc,
    is_date_only,
    is_leg_name,
    offset_minutes,
    to_sql_literals,
)
from tripledger.schemas import CARGO_STATES, LEG_MEMBERS, LEG_TYPES, TRIP_MEMBERS

# Spark's parser ignores anything after the first JSON value. Inside an array, trailing content either fails
# to parse or displaces the second element, a sentinel that a line cannot spoof because it is the line's own hash.
_WRAPPED_LINE = "concat('[', line, ',', xxhash64(line), ']')"

_LEG_TEXTS = f"""transform(
    transform(
        filter(map_entries(members), member -> {is_leg_name("member.key")}),
        member -> struct(member.key AS name, {as_object("member.value")} AS fields)),
    leg -> struct(
        try_cast(substr(leg.name, 5) AS INT) AS number,
        size(leg.fields) AS num_members,
        {as_text("leg.fields['arrive_time']")} AS arrive,
        {as_text("leg.fields['leave_time']")} AS leave,
        {as_text("leg.fields['type']")} AS type,
        {as_array("leg.fields['coordinate']")} AS items))"""

_TYPED_LEGS = f"""sort_array(transform(leg_texts, leg -> struct(
    leg.number AS leg,
    {parse_local_timestamp("leg.arrive")} AS arrive_time,
    {parse_local_timestamp("leg.leave")} AS leave_time,
    leg.type AS type,
    {as_number("get(leg.items, 0)")} AS xcoord,
    {as_number("get(leg.items, 1)")} AS ycoord,
    {offset_minutes("leg.arrive")} AS arrive_offset,
    {offset_minutes("leg.leave")} AS leave_offset,
    leg.num_members = {len(LEG_MEMBERS)} AND size(leg.items) = 2 AS has_shape,
    {is_date_only("leg.arrive")} OR {is_date_only("leg.leave")} AS has_bare_date)))"""

_HAS_VALID_STRUCTURE = f"""size(members) = {len(TRIP_MEMBERS)} + size(leg_texts) AND members['leg_1'] IS NOT NULL
    AND size(start_items) = 2 AND size(end_items) = 2"""

_MATCHES_FORMAT = f"""(has_shape
    AND job_id IS NOT NULL AND driver_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL
    AND start_state IN ({to_sql_literals(CARGO_STATES)}) AND end_state IN ({to_sql_literals(CARGO_STATES)})
    AND forall(typed_legs, leg -> leg.has_shape AND leg.type IN ({to_sql_literals(LEG_TYPES)})
        AND leg.arrive_time IS NOT NULL AND leg.leave_time IS NOT NULL)) IS TRUE"""

_HAS_BARE_DATE = "has_bare_date OR exists(typed_legs, leg -> leg.has_bare_date)"

_HAS_NUMERIC_POSITIONS = """start_xcoord IS NOT NULL AND start_ycoord IS NOT NULL
    AND end_xcoord IS NOT NULL AND end_ycoord IS NOT NULL
    AND forall(typed_legs, leg -> leg.xcoord IS NOT NULL AND leg.ycoord IS NOT NULL)"""

_LEGS = """transform(typed_legs, leg -> struct(
    leg.leg AS leg, leg.arrive_time AS arrive_time, leg.leave_time AS leave_time,
    leg.type AS type, leg.xcoord AS xcoord, leg.ycoord AS ycoord))"""

_DEPARTURES = f"""concat(
    array({to_utc("start_time", "start_offset")}),
    transform(typed_legs, leg -> {to_utc("leg.leave_time", "leg.leave_offset")}))"""

_ARRIVALS = f"""concat(
    transform(typed_legs, leg -> {to_utc("leg.arrive_time", "leg.arrive_offset")}),
    array({to_utc("end_time", "end_offset")}))"""

# Derived columns for canonical lines, whose timestamps are all in UTC.
_CANONICAL_LINE_EXPRS = {
    "is_json": "true",
    "departures": "concat(array(start_time), legs.leave_time)",
    "arrivals": "concat(legs.arrive_time, array(end_time))",
    "fits_format": "true",
    "has_bare_date": "false",
    "has_numeric_positions": "true",
}


def parse_json_members(lines: DataFrame, only_if: str = "true") -> DataFrame:
    """Parse the ``line`` column as JSON for rows matching the SQL predicate ``only_if``.

    Adds ``is_json`` (the line is exactly one standard JSON value) and ``members`` (a map from key to
    value if that value is an object, else null). For duplicate keys, the last value is kept; this requires
    the session setting ``spark.sql.variant.allowDuplicateKeys``, which this function enables.
    """
    lines.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parse_sql = (
        f"IF({only_if} AND is_valid_utf8(line), try_parse_json({_WRAPPED_LINE}), NULL)"
    )
    return (
        lines.selectExpr("*", f"{parse_sql} AS wrapped")
        .selectExpr(
            "*",
            "(try_variant_get(wrapped, '$[1]', 'bigint') = xxhash64(line)) IS TRUE AS is_json",
        )
        .selectExpr(
            "* EXCEPT (wrapped)",
            "IF(is_json, try_variant_get(wrapped, '$[0]', 'map<string, variant>'), NULL) AS members",
        )
    )


def parse_trip(lines: DataFrame) -> DataFrame:
    """Parse the ``line`` column as a trip. Missing or wrongly typed values become null.

    Adds ``is_json``, the columns of the jobs table, and:

    - ``legs``: the stops sorted by leg number, with timestamps in their original local time;
    - ``departures`` and ``arrivals``: each segment's start and end time, in UTC. Element k is the segment
      that leaves stop k, where stop 0 is the start of the job;
    - ``fits_format``: the line has exactly the members of a trip, with values of the expected types;
    - ``has_bare_date`` and ``has_numeric_positions``: the two checks not covered by ``fits_format``.
    """
    split_lines = lines.selectExpr(
        "*", f"{usual_lines.split_canonical_line('line')} AS pieces"
    )
    parsed = _parse_trip_from_members(
        parse_json_members(split_lines, only_if="pieces IS NULL")
    )
    return _apply_canonical_values(
        _apply_canonical_values(parsed, usual_lines.parse_trip_columns("pieces")),
        _CANONICAL_LINE_EXPRS,
    ).drop("pieces")


def select_with_pushdown_barrier(
    df: DataFrame, columns: Sequence[str], exprs: Sequence[str]
) -> DataFrame:
    """Select ``columns`` and the SQL expressions ``exprs``, evaluating each expression once per row.

    Predicate pushdown inlines a projection's expressions into the filter, which would reparse the line
    for every column the filter references. Filters on a generator's output are not pushed down.
    """
    return df.selectExpr(*columns, f"inline(array(struct({', '.join(exprs)})))")


def _apply_canonical_values(
    parsed: DataFrame, canonical_exprs: Mapping[str, str]
) -> DataFrame:
    select_exprs = (
        f"IF(pieces IS NULL, {name}, {expr}) AS {name}"
        for name, expr in canonical_exprs.items()
    )
    return parsed.selectExpr(f"* EXCEPT ({', '.join(canonical_exprs)})", *select_exprs)


def _parse_trip_from_members(parsed: DataFrame) -> DataFrame:
    raw_fields = parsed.selectExpr(
        "*",
        *_endpoint_raw_exprs("start"),
        *_endpoint_raw_exprs("end"),
        f"{_LEG_TEXTS} AS leg_texts",
    )
    typed_fields = raw_fields.selectExpr(
        "* EXCEPT (members, start_text, start_items, end_text, end_items, leg_texts)",
        *(
            f"{as_string(_member_sql(name))} AS {name}"
            for name in ("job_id", "driver_id")
        ),
        *_endpoint_typed_exprs("start"),
        *_endpoint_typed_exprs("end"),
        f"{_TYPED_LEGS} AS typed_legs",
        f"{_HAS_VALID_STRUCTURE} AS has_shape",
        f"{is_date_only('start_text')} OR {is_date_only('end_text')} AS has_bare_date",
    )
    return typed_fields.selectExpr(
        "* EXCEPT (start_offset, end_offset, typed_legs, has_shape, has_bare_date)",
        f"{_LEGS} AS legs",
        f"{_DEPARTURES} AS departures",
        f"{_ARRIVALS} AS arrivals",
        f"{_MATCHES_FORMAT} AS fits_format",
        f"{_HAS_BARE_DATE} AS has_bare_date",
        f"{_HAS_NUMERIC_POSITIONS} AS has_numeric_positions",
    )


def _member_sql(name: str) -> str:
    return f"members['{name}']"


def _endpoint_raw_exprs(endpoint: str) -> list[str]:
    return [
        f"{as_text(_member_sql(f'{endpoint}_time'))} AS {endpoint}_text",
        f"{as_array(_member_sql(f'{endpoint}_coordinate'))} AS {endpoint}_items",
    ]


def _endpoint_typed_exprs(endpoint: str) -> list[str]:
    return [
        f"{parse_local_timestamp(f'{endpoint}_text')} AS {endpoint}_time",
        f"{as_text(_member_sql(f'{endpoint}_state'))} AS {endpoint}_state",
        f"{as_number(f'get({endpoint}_items, 0)')} AS {endpoint}_xcoord",
        f"{as_number(f'get({endpoint}_items, 1)')} AS {endpoint}_ycoord",
        f"{offset_minutes(f'{endpoint}_text')} AS {endpoint}_offset",
    ]
