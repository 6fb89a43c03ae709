"""Detailed diagnostics for input lines. Validation, by contrast, reports only the first failed check."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tripledger.functions.clock import seconds_between
from tripledger.functions.json_values import (
    as_array,
    as_number,
    as_object,
    as_text,
    parse_local_timestamp,
    is_date_only,
    is_leg_name,
    is_string,
    to_sql_literals,
)
from tripledger.functions.usual_lines import is_canonical
from tripledger.operators.parsing import (
    select_with_pushdown_barrier,
    parse_json_members,
)
from tripledger.operators.validation import (
    RAW_LEG_NAMES,
    UNCHECKED_STOP,
    validate_lines,
)
from tripledger.schemas import (
    CARGO_STATES,
    LEG_MEMBERS,
    LEG_TYPES,
    MAX_LEGS,
    TRIP_MEMBERS,
)

# The top-level trip object (with parent '') and each leg that is a JSON object.
_OBJECTS = f"""concat(
    array(struct('' AS parent, members AS fields)),
    coalesce(filter(
        transform(
            filter(map_entries(members), member -> {is_leg_name("member.key")}),
            member -> struct(member.key AS parent, {as_object("member.value")} AS fields)),
        leg -> leg.fields IS NOT NULL), array()))"""

_REQUIRED_MEMBERS = f"IF(parent = '', array({to_sql_literals(TRIP_MEMBERS)}, 'leg_1'), array({to_sql_literals(LEG_MEMBERS)}))"

# Missing members get the value SQL NULL, which is distinct from a JSON null.
_PRESENT_AND_MISSING = f"""concat(
    map_entries(fields),
    transform(
        array_except({_REQUIRED_MEMBERS}, map_keys(fields)),
        name -> struct(name AS key, CAST(NULL AS VARIANT) AS value)))"""

_VIOLATED_RULE = f"""CASE
    WHEN member IS NULL THEN 'type'
    WHEN kind IS NULL THEN 'unexpected'
    WHEN value IS NULL THEN 'missing'
    WHEN kind = 'leg' THEN IF({as_object("value")} IS NULL, 'type', NULL)
    WHEN kind = 'coordinate' THEN CASE
        WHEN items IS NULL THEN 'type'
        WHEN size(items) != 2 THEN 'coordinate'
        WHEN {as_number("get(items, 0)")} IS NULL OR {as_number("get(items, 1)")} IS NULL THEN 'coordinate'
    END
    WHEN NOT {is_string("value")} THEN 'type'
    WHEN kind = 'state' AND text NOT IN ({to_sql_literals(CARGO_STATES)}) THEN 'enum'
    WHEN kind = 'type' AND text NOT IN ({to_sql_literals(LEG_TYPES)}) THEN 'enum'
    WHEN kind = 'time' AND ({parse_local_timestamp("text")} IS NULL OR {is_date_only("text")}) THEN 'time'
END"""


def find_format_violations(lines: DataFrame) -> DataFrame:
    """Return ``line_id``, ``parent``, ``member`` and ``rule`` for each member that violates the strict trip schema.

    ``parent`` is the enclosing leg, or empty at the top level. A non-object JSON value produces one row
    with an empty ``member``; invalid JSON produces no rows.
    """
    parsed = select_with_pushdown_barrier(
        _parse_non_canonical_lines(lines), ["line_id"], ["is_json", "members"]
    ).filter("is_json")
    kind_sql = f"""CASE
        WHEN parent != '' THEN {_member_kind_sql(LEG_MEMBERS)}
        WHEN {is_leg_name("member")} THEN 'leg'
        ELSE {_member_kind_sql(TRIP_MEMBERS)}
    END"""
    members = (
        parsed.selectExpr("line_id", f"inline({_OBJECTS})")
        .selectExpr(
            "line_id",
            "parent",
            f"inline_outer({_PRESENT_AND_MISSING}) AS (member, value)",
        )
        .selectExpr("*", f"{kind_sql} AS kind")
        .selectExpr(
            "*",
            f"IF(kind = 'coordinate', {as_array('value')}, NULL) AS items",
            f"IF(kind IN ('state', 'type', 'time'), {as_text('value')}, NULL) AS text",
        )
    )
    return (
        select_with_pushdown_barrier(
            members, ["line_id", "parent", "member"], [f"{_VIOLATED_RULE} AS rule"]
        )
        .filter("rule IS NOT NULL")
        .selectExpr("line_id", "parent", "coalesce(member, '') AS member", "rule")
    )


def find_numbering_violations(lines: DataFrame) -> DataFrame:
    """Return one row per JSON object with too many legs, numbering gaps or duplicate leg names, ignoring values."""
    leg_names_sql = f"IF(members IS NULL, NULL, {RAW_LEG_NAMES}) AS names"
    leg_numbers_sql = "transform(names, name -> try_cast(substr(name, 5) AS INT))"
    lines_with_legs = (
        select_with_pushdown_barrier(
            _parse_non_canonical_lines(lines), ["line_id"], [leg_names_sql]
        )
        .filter("size(names) > 0")
        .selectExpr("*", "size(array_distinct(names)) AS num_legs")
    )
    violation_exprs = [
        "num_legs",
        f"num_legs > {MAX_LEGS} AS too_many",
        f"array_min(array_except(sequence(1, num_legs), {leg_numbers_sql})) AS first_missing",
        "size(names) > num_legs AS has_repeat",
    ]
    return select_with_pushdown_barrier(
        lines_with_legs, ["line_id"], violation_exprs
    ).filter("too_many OR has_repeat OR first_missing IS NOT NULL")


def find_timing_violations(lines: DataFrame) -> DataFrame:
    """Return one row per out-of-order timestamp pair, for lines that pass all checks before ``timings``.

    ``leg`` is the stop departed at the first timestamp, or 0 for the trip start. ``source_checks`` indicates
    whether the standard validation rules include this comparison.
    """
    comparisons_sql = """array_append(
        transform(departures, (departure, stop) -> struct(
            CASE stop WHEN 0 THEN 'start_first' WHEN size(departures) - 1 THEN 'last_end' ELSE 'between' END
                AS comparison,
            stop AS leg, departure AS first_time, get(arrivals, stop) AS second_time)),
        struct('start_end' AS comparison,
            0 AS leg, get(departures, 0) AS first_time, try_element_at(arrivals, -1) AS second_time))"""
    return (
        validate_lines(lines, values=["departures", "arrivals"])
        .filter("is_good OR error_type = 'timings'")
        .selectExpr("line_id", f"inline({comparisons_sql})")
        .filter("first_time > second_time")
        .select(
            "line_id",
            "comparison",
            "leg",
            seconds_between("second_time", "first_time").alias("overlap_seconds"),
            (col("leg") != UNCHECKED_STOP).alias("source_checks"),
        )
    )


def _parse_non_canonical_lines(lines: DataFrame) -> DataFrame:
    """Parse only non-canonical lines, since canonical lines cannot have format or numbering violations."""
    return parse_json_members(lines, only_if=f"NOT {is_canonical('line')}")


def _member_kind_sql(member_kinds: dict[str, str]) -> str:
    when_clauses = " ".join(
        f"WHEN '{name}' THEN '{kind}'" for name, kind in member_kinds.items()
    )
    return f"CASE member {when_clauses} END"
