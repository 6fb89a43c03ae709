"""SQL expressions that parse a trip line in canonical form without a JSON parser.

Most lines are canonical: members in the documented order, sequentially numbered legs, ids without escapes or
commas, UTC timestamps and plain decimal coordinates. A single regular expression validates such a line against
the trip format, and splitting on commas then yields one token per value. This is more than twice as fast as
extracting typed values from a ``VARIANT``. Non-canonical lines may still be valid, but are slower to parse.
"""

from collections.abc import Iterable, Mapping

from tripledger.schemas import (
    CARGO_STATES,
    LEG_MEMBERS,
    LEG_TYPES,
    MAX_LEGS,
    TRIP_MEMBERS,
)

_COMMA_PATTERN = ", ?"
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*)(?:\.\d+)?"

# Dates valid in every year: days 1 to 28, the 29th and 30th outside February, and the 31st of 31-day months.
_DATE_PATTERN = r"[12]\d{3}-(?:(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31)"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?"

# The regex engine sees invalid UTF-8 bytes as U+FFFD.
_VALUE_PATTERNS = {
    "id": r'"[^"\\,\x00-\x1F\x{FFFD}]*"',
    "time": f'"{_DATE_PATTERN}T{_TIME_PATTERN}Z?"',
    "state": f'"(?:{"|".join(CARGO_STATES)})"',
    "type": f'"(?:{"|".join(LEG_TYPES)})"',
    "coordinate": rf"\[{_NUMBER_PATTERN}{_COMMA_PATTERN}{_NUMBER_PATTERN}\]",
}

# Token counts before the first leg, per leg, and after the last leg.
_NUM_START_TOKENS = 6
_TOKENS_PER_LEG = 5
_NUM_END_TOKENS = 4


def is_canonical(line: str) -> str:
    """Check whether a line is canonical, which implies it matches the strict format with legs numbered 1 to n."""
    before_legs = _members_pattern(
        TRIP_MEMBERS, (name for name in TRIP_MEMBERS if not name.startswith("end_"))
    )
    after_legs = _members_pattern(
        TRIP_MEMBERS, (name for name in TRIP_MEMBERS if name.startswith("end_"))
    )
    leg_pattern = rf'"leg_\d+": ?\{{{_members_pattern(LEG_MEMBERS, LEG_MEMBERS)}\}}{_COMMA_PATTERN}'
    leg_order_pattern = ""
    for leg_number in range(MAX_LEGS, 0, -1):
        leg_order_pattern = (
            rf'(?:"leg_{leg_number}"[^}}]*\}}{_COMMA_PATTERN}{leg_order_pattern})?'
        )
    pattern = rf'\A *\{{{before_legs}{_COMMA_PATTERN}(?={leg_order_pattern}"end_)(?:{leg_pattern})++{after_legs}\}} *\z'
    return f"{line} RLIKE r'{pattern}'"


def split_canonical_line(line: str) -> str:
    """Split a canonical line on commas into tokens. Any other line returns null."""
    return f"IF({is_canonical(line)}, split({line}, ','), NULL)"


def parse_trip_columns(tokens: str) -> dict[str, str]:
    """Parse the tokens from ``split_canonical_line`` into the jobs table columns and the ``legs`` array."""
    job_id, driver_id, *start_tokens = (
        f"{tokens}[{index}]" for index in range(_NUM_START_TOKENS)
    )
    end_tokens = (
        f"element_at({tokens}, {index})" for index in range(-_NUM_END_TOKENS, 0)
    )
    return {
        "job_id": _parse_string(job_id),
        "driver_id": _parse_string(driver_id),
        **_parse_terminal_columns("start", *start_tokens),
        **_parse_terminal_columns("end", *end_tokens),
        "legs": _parse_legs(tokens),
    }


def _members_pattern(member_types: Mapping[str, str], names: Iterable[str]) -> str:
    return _COMMA_PATTERN.join(
        f'"{name}": ?{_VALUE_PATTERNS[member_types[name]]}' for name in names
    )


def _parse_terminal_columns(
    prefix: str, time: str, state: str, x: str, y: str
) -> dict[str, str]:
    return {
        f"{prefix}_time": _time(time),
        f"{prefix}_state": _parse_string(state),
        f"{prefix}_xcoord": _parse_xcoord(x),
        f"{prefix}_ycoord": _parse_ycoord(y),
    }


def _parse_legs(tokens: str) -> str:
    num_legs = f"INT((size({tokens}) - {_NUM_START_TOKENS + _NUM_END_TOKENS}) DIV {_TOKENS_PER_LEG})"
    arrive_time, leg_type, leave_time, x, y = (
        f"{tokens}[number * {_TOKENS_PER_LEG} + {_NUM_START_TOKENS - _TOKENS_PER_LEG + offset}]"
        for offset in range(_TOKENS_PER_LEG)
    )
    return f"""transform(sequence(1, {num_legs}), number -> struct(
        number AS leg, {_time(arrive_time)} AS arrive_time, {_time(leave_time)} AS leave_time,
        {_parse_string(leg_type)} AS type, {_parse_xcoord(x)} AS xcoord, {_parse_ycoord(y)} AS ycoord))"""


def _parse_string(token: str) -> str:
    return f"""substring_index(substring_index({token}, '"', -2), '"', 1)"""


def _time(token: str) -> str:
    return f"CAST({_parse_string(token)} AS TIMESTAMP_NTZ)"


def _parse_xcoord(token: str) -> str:
    return f"DOUBLE(substring_index({token}, '[', -1))"


def _parse_ycoord(token: str) -> str:
    return f"DOUBLE(substring_index({token}, ']', 1))"
