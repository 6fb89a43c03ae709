"""Tests for validation results and parsed values of individual lines. All malformed lines are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import lit

from tests.support import timestamp_at, make_dataframe, incoming, line, rows_of, stop
from tripledger.operators.diagnosis import (
    find_format_violations,
    find_numbering_violations,
    find_timing_violations,
)
from tripledger.operators.trips import validate_for_loading, to_leg_rows
from tripledger.operators.validation import Rules, validate_lines, parse_valid_trips


def time(minutes: float, utc_offset: str = "") -> str:
    return timestamp_at(minutes).isoformat() + utc_offset


def unicode_escape(character: str) -> str:
    return f"\\u{ord(character):04x}"


def prepend_member(member: str, text: str) -> str:
    return "{" + member + ", " + text[1:]


# name: (line, expected error type under standard rules, expected error type under strict rules)
VALIDATION_CASES = {
    "one leg": (line(num_legs=1), None, None),
    "twenty legs": (line(num_legs=20), None, None),
    "outer white space": (f" \t{line()}\t ", None, None),
    "escapes": (
        line()
        .replace("g_1", f"g{unicode_escape('_')}1")
        .replace("LOAD", f"{unicode_escape('L')}OAD"),
        None,
        None,
    ),
    "ids that look like JSON": (line('","leg_9":{', driver_id="\\"), None, None),
    "legs out of order in the text": (
        line(num_legs=0, leg_2=stop(2), leg_1=stop(1)),
        None,
        None,
    ),
    "position without a fix": (line(start_coordinate=[0, 0]), None, None),
    "last repeated member counts": (
        prepend_member('"driver_id": null', line()),
        None,
        None,
    ),
    "stop left before it is reached": (
        line(leg_2=stop(2, leave_time=time(30))),
        None,
        None,
    ),
    "equal times": (line(start_time=time(20), end_time=time(45)), None, None),
    "in order only as instants": (line(start_time=time(120, "+02:00")), None, None),
    "null": (None, "syntax", "syntax"),
    "blank": (" ", "syntax", "syntax"),
    "cut": (line()[:-1], "syntax", "syntax"),
    "glued": (line() + line(), "syntax", "syntax"),
    "trailing word": (line() + " x", "syntax", "syntax"),
    "trailing list end": (line() + ",0]", "syntax", "syntax"),
    "single quotes": (line().replace('"', "'"), "syntax", "syntax"),
    "not a number": (line(end_coordinate=[float("nan"), 1]), "syntax", "syntax"),
    "leading zero": (line().replace("40.5", "040.5"), "syntax", "syntax"),
    "raw tab in a string": (line("a b").replace("a b", "a\tb"), "syntax", "syntax"),
    "JSON null": ("null", "schema", "schema"),
    "list of one trip": (f"[{line()}]", "schema", "schema"),
    "deeply nested id": (
        line("deep").replace('"deep"', "[" * 400 + "]" * 400),
        "schema",
        "schema",
    ),
    "missing member": (line(without=["end_state"]), "schema", "schema"),
    "extra member": (line(note="x"), "schema", "schema"),
    "renamed member": (
        line(without=["end_state"], End_state="LOADED"),
        "schema",
        "schema",
    ),
    "numeric id": (line(5), "schema", "schema"),
    "misspelt state": (line(start_state="Loaded"), "schema", "schema"),
    "no first leg": (line(without=["leg_1"]), "schema", "schema"),
    "leg number with a leading zero": (line(leg_03=stop(3)), "schema", "schema"),
    "extra member in a leg": (line(leg_2=stop(2, dock=4)), "schema", "schema"),
    "leg that is a list": (line(leg_2=list(stop(2).values())), "schema", "schema"),
    "three coordinate items": (
        line(leg_1=stop(1, coordinate=[1, 2, 3])),
        "schema",
        "schema",
    ),
    "quoted coordinate": (line(start_coordinate="[1,2]"), "schema", "schema"),
    "impossible date": (line(start_time="2023-02-29T08:00:00"), "schema", "schema"),
    "hour 24": (
        line(leg_1=stop(1, leave_time="2024-04-29T24:00:00")),
        "schema",
        "schema",
    ),
    "seven fraction digits": (
        line(start_time=time(0) + ".1234567"),
        "schema",
        "schema",
    ),
    "bare date with a zone": (line(start_time="2024-04-29Z"), "schema", "schema"),
    "bare date": (line(start_time="2024-04-29"), None, "schema"),
    "quoted coordinate item": (line(end_coordinate=["40", 60]), None, "schema"),
    "boolean coordinate item": (
        line(leg_1=stop(1, coordinate=[True, 60])),
        None,
        "schema",
    ),
    "twenty-one legs": (line(num_legs=21), "legs", "legs"),
    "three thousand legs": (line(num_legs=3000), "legs", "legs"),
    "gap": (line(num_legs=3, without=["leg_2"]), "legs", "legs"),
    "huge leg number": (line(**{"leg_" + "9" * 40: stop(3)}), "legs", "legs"),
    "repeated leg": (prepend_member('"leg_1": 5', line()), None, "legs"),
    "repeated leg in sequence": (line().replace("leg_2", "leg_1"), None, "legs"),
    "end before start": (line(num_legs=1, end_time=time(-1)), "timings", "timings"),
    "start after first arrival": (
        line(start_time=time(20) + ".000001"),
        "timings",
        "timings",
    ),
    "out of order only as instants": (
        line(start_time=time(0, "-00:21")),
        "timings",
        "timings",
    ),
    "second stop left too late": (
        line(num_legs=3, leg_2=stop(2, leave_time=time(61))),
        "timings",
        "timings",
    ),
    "last stop left too late": (line(end_time=time(44)), "timings", "timings"),
    "first stop left too late": (
        line(leg_1=stop(1, leave_time=time(41))),
        None,
        "timings",
    ),
    "only stop left too late": (line(num_legs=1, end_time=time(24)), None, "timings"),
    "empty truck unloads": (
        line(start_state="UNLOADED", leg_1=stop(1, type="UNLOAD")),
        "loading",
        "loading",
    ),
    "first fault wins": (line(num_legs=21, end_time=time(-1)), "legs", "legs"),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    lines_df = make_dataframe(
        spark,
        "incoming_lines",
        incoming(*(text for text, _, _ in VALIDATION_CASES.values())),
    )
    standard, strict = (
        rows_of(validate_lines(lines_df, rules), "line_id", "error_type", "is_good")
        for rules in Rules
    )
    return {
        name: (*a[1:], *b[1:])
        for name, a, b in zip(VALIDATION_CASES, standard, strict, strict=True)
    }


@pytest.mark.parametrize("name", VALIDATION_CASES)
def test_validation_result(verdicts, name):
    _, standard_error, strict_error = VALIDATION_CASES[name]
    assert verdicts[name] == (
        standard_error,
        standard_error in (None, "loading"),
        strict_error,
        strict_error is None,
    )


def test_format_violations_match_strict_schema_errors(spark):
    lines_df = make_dataframe(
        spark,
        "incoming_lines",
        incoming(*(text for text, _, _ in VALIDATION_CASES.values())),
    )
    expected = {
        (line_id,)
        for line_id, (_, _, strict_error) in enumerate(VALIDATION_CASES.values())
        if strict_error == "schema"
    }
    assert set(rows_of(find_format_violations(lines_df), "line_id")) == expected


def test_invalid_utf8_is_a_syntax_error(spark):
    invalid_utf8 = line("?").encode().replace(b"?", b"\xff")
    lines_df = spark.range(1).select(lit(invalid_utf8).cast("string").alias("line"))
    assert rows_of(validate_lines(lines_df), "error_type") == [("syntax",)]


def test_values_are_unescaped_and_timestamps_preserve_local_time(spark):
    text = line(
        ' a"🚚 ',
        start_time="2024-04-29",
        end_time="2024-04-29T23:59:59.25+05:30",
        start_coordinate=["40", 6.05e1],
        end_coordinate=[-7, None],
    )
    trips_df = parse_valid_trips(
        make_dataframe(spark, "incoming_lines", incoming(text))
    )
    assert rows_of(trips_df, "job_id", "start_time", "end_time") == [
        (' a"🚚 ', datetime(2024, 4, 29), datetime(2024, 4, 29, 23, 59, 59, 250000))
    ]
    assert rows_of(
        trips_df, "start_xcoord", "start_ycoord", "end_xcoord", "end_ycoord"
    ) == [(None, 60.5, -7.0, None)]


def test_coordinates_are_parsed_without_precision_loss(spark):
    numbers = [
        0.1,
        41.80417,
        62.352830000000004,
        1e-7,
        -123456789.12345679,
        1e22,
        5e-324,
    ]
    lines_df = make_dataframe(
        spark,
        "incoming_lines",
        incoming(*(line(end_coordinate=[number, 1]) for number in numbers)),
    )
    assert rows_of(parse_valid_trips(lines_df), "line_id", "end_xcoord") == list(
        enumerate(numbers)
    )


def test_legs_are_sorted_numerically_not_lexicographically(spark):
    trips_df = parse_valid_trips(
        make_dataframe(spark, "incoming_lines", incoming(line("a_1", num_legs=11)))
    )
    assert [leg.leg for leg in trips_df.first().legs] == list(range(1, 12))
    assert rows_of(to_leg_rows(trips_df), "leg", "leg_id", "arrive_time")[9] == (
        10,
        "a_1_10",
        timestamp_at(200),
    )


def test_loadable_lines_require_ids_within_character_limit_and_numeric_coordinates(
    spark,
):
    cases = [
        (line("x" * 253, num_legs=9, driver_id="🚚" * 255), True),
        (line("x" * 253, num_legs=10), False),
        (line(driver_id="x" * 256), False),
        (line(leg_2=stop(2, coordinate=[1, None])), False),
        ("{}", False),
    ]
    validated_df = validate_for_loading(
        make_dataframe(spark, "incoming_lines", incoming(*(text for text, _ in cases)))
    )
    assert rows_of(validated_df, "line_id", "is_loadable") == [
        (line_id, is_loadable) for line_id, (_, is_loadable) in enumerate(cases)
    ]


def test_reports_all_format_violations_without_descending_into_invalid_members(spark):
    second_leg = {
        "arrive_time": "soon",
        "type": "load",
        "coordinate": [1],
        "dock": {"type": 1},
    }
    text = line(
        None, without=["end_time"], leg_1=[stop(1)], leg_2=second_leg, leg_x={"type": 1}
    )
    assert rows_of(
        find_format_violations(
            make_dataframe(spark, "incoming_lines", incoming(text, "5", "{"))
        )
    ) == [
        (0, "", "end_time", "missing"),
        (0, "", "job_id", "type"),
        (0, "", "leg_1", "type"),
        (0, "", "leg_x", "unexpected"),
        (0, "leg_2", "arrive_time", "time"),
        (0, "leg_2", "coordinate", "coordinate"),
        (0, "leg_2", "dock", "unexpected"),
        (0, "leg_2", "leave_time", "missing"),
        (0, "leg_2", "type", "enum"),
        (1, "", "", "type"),
    ]


def test_numbering_violations_depend_only_on_member_names(spark):
    texts = [
        '{"leg_3": 0, "leg_1": 0, "leg_3": 0, "leg_02": 0}',
        line(num_legs=21),
        line(),
        "{}",
        '{"leg_2": 0} x',
    ]
    violations_df = find_numbering_violations(
        make_dataframe(spark, "incoming_lines", incoming(*texts))
    )
    assert rows_of(violations_df) == [
        (0, 2, False, 2, True),
        (1, 21, True, None, False),
    ]


def test_timing_violations_include_pair_skipped_by_standard_rules(spark):
    text = line(
        start_time=time(50), leg_1=stop(1, leave_time=time(40.5)), end_time=time(44)
    )
    assert rows_of(
        find_timing_violations(make_dataframe(spark, "incoming_lines", incoming(text)))
    ) == [
        (0, "between", 1, 30.0, False),
        (0, "last_end", 2, 60.0, True),
        (0, "start_end", 0, 360.0, True),
        (0, "start_first", 0, 1800.0, True),
    ]
