"""Repair formatting errors in trip lines so that they can be revalidated."""

from collections.abc import Callable, Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame

from tripledger.functions.json_values import (
    as_array,
    as_object,
    as_text,
    has_lone_surrogate,
    is_leg_name,
    is_string,
    to_sql_literals,
)
from tripledger.operators.parsing import (
    select_with_pushdown_barrier,
    parse_json_members,
)
from tripledger.schemas import LEG_MEMBERS, TRIP_MEMBERS

_JSON_NUMBER = r"\A-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"


def repair_lines(lines: DataFrame) -> DataFrame:
    """Add a ``mended`` column with the repaired line, or null if the line is not a single JSON object.

    Quoted coordinate values that are finite numbers are unquoted. States and leg types are trimmed and
    uppercased. Unknown members are dropped unless they hold an object or an array, which may be a
    misspelt leg. For duplicate keys, the last value is kept. All other values are unchanged.
    """

    def leg_value_sql(member: str) -> str:
        return _repaired_value_sql(member, LEG_MEMBERS)

    def trip_value_sql(member: str) -> str:
        fields = as_object(f"{member}.value")
        leg_json = _json_object_sql(
            fields,
            "field",
            f"field.key IN ({to_sql_literals(LEG_MEMBERS)})",
            leg_value_sql,
        )
        is_leg = f"{is_leg_name(f'{member}.key')} AND {fields} IS NOT NULL"
        return f"IF({is_leg}, {leg_json}, {_repaired_value_sql(member, TRIP_MEMBERS)})"

    is_known_key = f"member.key IN ({to_sql_literals(TRIP_MEMBERS)}) OR {is_leg_name('member.key')}"
    trip_json = _json_object_sql("members", "member", is_known_key, trip_value_sql)
    ids = ", ".join(as_text(f"members['{name}']") for name in ("job_id", "driver_id"))
    may_corrupt_id = (
        f"contains(concat_ws('', {ids}), '?') AND {has_lone_surrogate('line')}"
    )
    return select_with_pushdown_barrier(
        parse_json_members(lines),
        lines.columns,
        [f"IF({may_corrupt_id}, NULL, {trip_json}) AS mended"],
    )


def _json_object_sql(
    members: str, member: str, is_known_key: str, value_sql: Callable[[str], str]
) -> str:
    is_nested = f"{as_object(f'{member}.value')} IS NOT NULL OR {as_array(f'{member}.value')} IS NOT NULL"
    filtered_entries = (
        f"filter(map_entries({members}), {member} -> {is_known_key} OR {is_nested})"
    )
    json_entries = f"transform({filtered_entries}, {member} -> concat({_json_string_sql(f'{member}.key')}, ':', {value_sql(member)}))"
    return f"concat('{{', array_join({json_entries}, ','), '}}')"


def _repaired_value_sql(member: str, member_kinds: Mapping[str, str]) -> str:
    def has_kind(*kinds: str) -> str:
        return f"{member}.key IN ({to_sql_literals(name for name, kind in member_kinds.items() if kind in kinds)})"

    value, text = f"{member}.value", as_text("item")
    is_finite = f"abs(try_cast({text} AS DOUBLE)) < DOUBLE('inf')"
    is_quoted_number = (
        f"{is_string('item')} AND {text} RLIKE r'{_JSON_NUMBER}' AND {is_finite}"
    )
    items = f"transform({as_array(value)}, item -> IF({is_quoted_number}, {text}, to_json(item)))"
    upper_case = (
        f"translate(trim({as_text(value)}), '{ascii_lowercase}', '{ascii_uppercase}')"
    )
    return f"""CASE
        WHEN {has_kind("coordinate")} AND {as_array(value)} IS NOT NULL THEN concat('[', array_join({items}, ','), ']')
        WHEN {has_kind("state", "type")} AND {is_string(value)} THEN {_json_string_sql(upper_case)}
        ELSE to_json({value})
    END"""


def _json_string_sql(text: str) -> str:
    return f"to_json(CAST({text} AS VARIANT))"
