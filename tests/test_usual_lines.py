"""Tests that the fast path for canonical lines matches the JSON parser exactly. Malformed lines are synthetic."""

from itertools import product
from random import Random

from pyspark.sql import DataFrame

from tests.support import make_dataframe, incoming, line, rows_of, stop
from tripledger.functions.usual_lines import is_canonical
from tripledger.operators.parsing import parse_trip


def assert_fast_and_general_paths_agree(lines_df: DataFrame) -> int:
    """Assert that both parsing paths agree and return the number of canonical lines.

    A leading tab forces the general path without changing the JSON value.
    """
    indented_df = lines_df.selectExpr("line_id", "concat(char(9), line) AS line")
    assert indented_df.filter(is_canonical("line")).isEmpty()
    fast_path_rows, general_path_rows = (
        parse_trip(df).drop("line").toArrow().sort_by("line_id").to_pylist()
        for df in (lines_df.select("line_id", "line"), indented_df)
    )
    for actual, expected in zip(fast_path_rows, general_path_rows, strict=True):
        assert actual == expected
    return lines_df.filter(is_canonical("line")).count()


def test_most_realistic_lines_are_canonical(spark, sample_dir):
    lines_df = spark.read.parquet(f"{sample_dir}/incoming_lines.parquet")
    assert assert_fast_and_general_paths_agree(lines_df) > 0.8 * lines_df.count()


def test_parsing_paths_agree_on_single_character_mutations(spark):
    rng = Random(3)
    text = line("j]1", driver_id="[?:{", start_time="2024-04-29T07:00:00.25Z").replace(
        "?", "é"
    )
    replacements = ["", *'0139-+.eE ,:"\\{}[]Z\t\x00٣']
    mutated_lines = [
        text[:index] + rng.choice(replacements) + text[index + num_removed :]
        for index, num_removed, _ in product(range(len(text) + 1), (0, 1), range(6))
    ]
    assert (
        assert_fast_and_general_paths_agree(
            make_dataframe(spark, "incoming_lines", incoming(*mutated_lines))
        )
        > 100
    )


def test_only_valid_calendar_dates_and_times_are_accepted(spark):
    date_cases = [
        f"{year}-{month:02}-{day:02}T00:00:00"
        for year, month, day in product((2023, 2024), range(14), range(33))
    ]
    time_cases = [
        f"2024-04-29T{time}"
        for time in ("23:59:59.999999", "24:00:00", "10:60:00", "10:00:60")
    ]
    lines_df = make_dataframe(
        spark,
        "incoming_lines",
        incoming(*(line(start_time=ts) for ts in date_cases + time_cases)),
    )
    assert assert_fast_and_general_paths_agree(lines_df) == 2 * 365 + 1
    assert parse_trip(lines_df).filter("fits_format").count() == 365 + 366 + 1


def test_canonical_lines_require_sequential_legs_within_limit(spark):
    canonical = [line(num_legs=count) for count in range(1, 21)]
    non_canonical = [
        line(num_legs=0),
        line(num_legs=21),
        line(leg_4=stop(4)),
        line().replace("leg_2", "leg_1"),
    ]
    lines_df = make_dataframe(
        spark, "incoming_lines", incoming(*canonical, *non_canonical)
    )
    assert_fast_and_general_paths_agree(lines_df)
    assert rows_of(lines_df.filter(is_canonical("line")), "line_id") == [
        (line_id,) for line_id in range(len(canonical))
    ]
