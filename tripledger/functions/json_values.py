"""SQL expressions that extract typed trip fields from ``VARIANT`` values.

Each function takes and returns SQL text, so that it can be used inside the lambdas of ``transform``
and ``filter``. The expressions never raise: a type mismatch returns null.
"""

from collections.abc import Iterable

_LEG_NAME_PATTERN = r"\Aleg_[1-9][0-9]*\z"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?"
_UTC_OFFSET_PATTERN = r"Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9]"
_TIMESTAMP_OR_DATE_PATTERN = (
    rf"\A({_DATE_PATTERN}(?:{_TIME_PATTERN}|\z))(?:{_UTC_OFFSET_PATTERN})?\z"
)
_COMPLETE_ESCAPE_PATTERN = r"(?i)\\\\|\\ud[89ab]..\\ud[c-f].."
_SURROGATE_PATTERN = r"(?i)\\ud[89a-f]"


def to_sql_literals(values: Iterable[str]) -> str:
    """Format strings as comma-separated SQL literals for ``IN (...)`` and ``array(...)``, without escaping."""
    return ", ".join(f"'{value}'" for value in values)


def is_leg_name(name: str) -> str:
    """Check whether a member name is ``leg_`` followed by a positive integer without a leading zero."""
    return f"(startswith({name}, 'leg_') AND {name} RLIKE r'{_LEG_NAME_PATTERN}')"


def as_object(value: str) -> str:
    """Cast a JSON object to a map of its members."""
    return f"try_variant_get({value}, '$', 'map<string, variant>')"


def as_array(value: str) -> str:
    """Cast a JSON array to an array of variants."""
    return f"try_variant_get({value}, '$', 'array<variant>')"


def as_text(value: str) -> str:
    """Cast any JSON value to a string. Sufficient for timestamps and enums, which only JSON strings can match."""
    return f"try_variant_get({value}, '$', 'string')"


def is_string(value: str) -> str:
    """Check whether a value is a JSON string."""
    return f"schema_of_variant({value}) = 'STRING'"


def as_string(value: str) -> str:
    """Extract a JSON string. Numbers and other types return null instead of being coerced."""
    return f"IF({is_string(value)}, {as_text(value)}, NULL)"


def as_number(value: str) -> str:
    """Extract a JSON number. Quoted numbers and booleans, which a cast would accept, return null."""
    number = f"try_variant_get({value}, '$', 'double')"
    return f"IF(schema_of_variant({value}) IN ('STRING', 'BOOLEAN'), NULL, {number})"


def has_lone_surrogate(text: str) -> str:
    """Check whether JSON text has an unpaired surrogate escape, which a stored string cannot represent."""
    return f"regexp_replace({text}, r'{_COMPLETE_ESCAPE_PATTERN}', ' ') RLIKE r'{_SURROGATE_PATTERN}'"


def parse_local_timestamp(text: str) -> str:
    """Parse a timestamp, ignoring its UTC offset. Date-only values become midnight; invalid values become null."""
    return f"try_cast(regexp_extract({text}, r'{_TIMESTAMP_OR_DATE_PATTERN}', 1) AS TIMESTAMP_NTZ)"


def is_date_only(text: str) -> str:
    """Check whether a string accepted by ``parse_local_timestamp`` has no time component."""
    return f"octet_length({text}) = 10"


def offset_minutes(text: str) -> str:
    """Return the UTC offset in minutes of a string accepted by ``parse_local_timestamp``, or 0 if it has none."""
    sign, hours, minutes = (
        f"substr({text}, {substr_args})" for substr_args in ("-6, 1", "-5, 2", "-2")
    )
    return f"""IF(
        octet_length({text}) >= 25 AND {sign} IN ('+', '-'),
        IF({sign} = '-', -1, 1) * (try_cast({hours} AS INT) * 60 + try_cast({minutes} AS INT)),
        0)"""


def to_utc(local_timestamp: str, offset: str) -> str:
    """Convert a local timestamp to UTC, so that timestamps with different offsets can be compared."""
    return f"IF({offset} = 0, {local_timestamp}, {local_timestamp} - make_dt_interval(0, 0, {offset}))"
