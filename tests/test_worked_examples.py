"""Tests for reports on small datasets with hand-calculated expected values. Malformed lines are synthetic."""

import math
from datetime import date

import pytest
from pytest import approx

from tests.support import timestamp_at, incoming, job, leg, line, rows_of, write_tables
from tripledger.plans import archives, drivers, forecasts, lines, places, trips, volume

# Length of one degree of latitude. All drives in the fleet fixture run along a single meridian.
KM_PER_DEGREE = 6371 * math.pi / 180
MINUTES_PER_DAY = 1440
MONDAY = date(2024, 4, 29)


@pytest.fixture(scope="module")
def fleet_dir(tmp_path_factory):
    """Write a small fleet dataset in which only trip "a" is valid.

    It covers 0.5 degrees unloaded in one hour, then 1 degree in one hour and 1.5 degrees in three hours.
    """
    jobs = [
        job("a", "ann", end=340, start_state="UNLOADED", end_state="LOADED"),
        job("b", "ann", start=400, end=500, start_xcoord=41.0, start_state="UNLOADED"),
        job(
            "c",
            "Ann ",
            start=8 * MINUTES_PER_DAY,
            end=8 * MINUTES_PER_DAY + 30,
            start_state="UNLOADED",
        ),
    ]
    legs = [
        leg("a", 1, 60, 70, (40.5, 60.0)),
        leg("a", 2, 130, 160, (41.5, 60.0), type="UNLOAD"),
        leg(
            "c",
            1,
            8 * MINUTES_PER_DAY + 10,
            8 * MINUTES_PER_DAY + 5,
            (0.0, 0.0),
            type="UNLOAD",
        ),
        leg("c", 3, 8 * MINUTES_PER_DAY + 60, 8 * MINUTES_PER_DAY + 80, (40.5, 60.0)),
        leg("orphan", 1, 0, 1, (40.5, 60.0), type="UNLOAD"),
    ]
    return write_tables(tmp_path_factory.mktemp("fleet"), jobs=jobs, legs=legs)


def as_stored(job_id, **changes):
    """Return the job row corresponding to ``line(job_id)``, with optional overrides."""
    return job(job_id, start_ycoord=60.5, end_xcoord=40.5, end_ycoord=60.5, **changes)


def make_leg_rows(job_id, num_legs=2):
    return [
        leg(job_id, k, 20 * k, 20 * k + 5, (40 + k / 100, 60.5))
        for k in range(1, num_legs + 1)
    ]


def test_trip_summary(spark, fleet_dir):
    assert rows_of(trips.trip_summary(spark, fleet_dir)) == [
        ("a", "ann", 2, 1, 20400, 18000, 2400, approx(3 * KM_PER_DEGREE)),
        ("b", "ann", 0, 0, 6000, None, None, None),
        ("c", "Ann ", 2, 1, 1800, 900, 900, approx(0.5 * KM_PER_DEGREE)),
    ]


def test_stored_trip_audit(spark, fleet_dir):
    trip_c_issues = (
        "empty_unload",
        "leg_gap",
        "negative_travel",
        "negative_work",
        "no_fix",
    )
    expected = [
        ("b", "no_legs", 1),
        *(("c", issue, 1) for issue in trip_c_issues),
        ("orphan", "no_job", 1),
    ]
    assert rows_of(trips.stored_trip_audit(spark, fleet_dir)) == expected


def test_driver_scorecard(spark, fleet_dir):
    assert rows_of(drivers.driver_scorecard(spark, fleet_dir)) == [
        ("Ann ", date(2024, 5, 6), 1, 2, 450, 0, None, 0),
        (
            "ann",
            MONDAY,
            2,
            2,
            1200,
            approx(3 * KM_PER_DEGREE),
            approx(3 * KM_PER_DEGREE / 5),
            1,
        ),
    ]


def test_empty_running(spark, fleet_dir):
    expected = (
        "ann",
        approx(3 * KM_PER_DEGREE),
        approx(0.5 * KM_PER_DEGREE),
        approx(1 / 6),
    )
    assert rows_of(drivers.empty_running(spark, fleet_dir)) == [expected]


def test_between_job_moves(spark, fleet_dir):
    expected = (
        "b",
        "a",
        "ann",
        3600,
        approx(KM_PER_DEGREE),
        approx(KM_PER_DEGREE),
        True,
    )
    assert rows_of(drivers.between_job_moves(spark, fleet_dir)) == [expected]


def test_between_job_moves_links_skewed_driver_jobs_across_slices(
    spark, tmp_path, as_if_large
):
    jobs = [
        job(f"{i:03}", "pool" if i < 90 else "own", start=i // 2) for i in range(100)
    ]
    moves_df = drivers.between_job_moves(spark, write_tables(tmp_path, jobs=jobs))
    assert rows_of(moves_df, "job_id", "prev_job_id") == [
        (f"{k:03}", f"{k - 1:03}") for k in range(1, 100) if k != 90
    ]


def test_driver_id_variants(spark, fleet_dir):
    assert rows_of(drivers.driver_id_variants(spark, fleet_dir)) == [
        ("Ann ", 1, "ann", 2)
    ]


def test_job_trend(spark, fleet_dir):
    rows = rows_of(volume.job_trend(spark, fleet_dir))
    assert rows[0] == (MONDAY, 2, 2, 2, None)
    assert [row[1:] for row in rows[1:]] == [(0, 2, 2, None)] * 6 + [
        (0, 0, 2, 0.0),
        (1, 1, 3, 0.5),
    ]


def test_peak_hour_of_day(spark, fleet_dir):
    hours = [(8, 1, 2, 0.4), (9, 2, 2, 0.4), (10, 3, 1, 0.2)]
    assert rows_of(volume.peak_hour_of_day(spark, fleet_dir)) == [
        (days, *hour) for days in (7, 30) for hour in hours
    ]


def test_multi_year_job_is_in_progress_in_every_hour(spark, tmp_path):
    result_df = volume.jobs_in_progress_by_hour(
        spark, write_tables(tmp_path, jobs=[job("a", end=30_000 * 60)])
    )
    assert rows_of(result_df) == [
        (timestamp_at(60 * hour), 1, 1) for hour in range(30_000)
    ]


def test_stop_hotspots(spark, fleet_dir):
    expected = [(4050, 6000, 3, 2, 2, 600, 9), (4150, 6000, 1, 0, 1, 1800, 10)]
    assert rows_of(places.stop_hotspots(spark, fleet_dir)) == expected


def test_long_stop_outliers(spark, tmp_path):
    # Q1 and Q3 are the 6th and 16th of 21 sorted durations (6 and 16 minutes), so the outlier threshold is 46.
    legs = [leg(str(minutes), 1, 0, minutes) for minutes in (*range(1, 20), 46, 47)]
    legs.append(leg("too few peers", 1, 0, 900, type="UNLOAD"))
    result_df = places.long_stop_outliers(spark, write_tables(tmp_path, legs=legs))
    assert rows_of(result_df) == [("47_1", "47", 2820, 2760, 21)]


def test_swapped_positions(spark, tmp_path):
    legs = [
        leg("a", k, position=position)
        for k, position in enumerate([(41.0, 60.0), (60.0, 41.0), (10.0, 10.0)], 1)
    ]
    result_df = trips.swapped_positions(
        spark, write_tables(tmp_path, jobs=[job("a")], legs=legs)
    )
    assert rows_of(result_df, "leg_id", "swapped_km") == [
        ("a_2", approx(KM_PER_DEGREE))
    ]


def test_forecast_trains_on_full_history(spark, tmp_path):
    legs = [
        leg("old", 1, arrive=-21 * 7 * MINUTES_PER_DAY),
        leg("recent", 1, arrive=60 - 7 * MINUTES_PER_DAY),
    ]
    result_df = forecasts.hourly_stop_forecast(
        spark, write_tables(tmp_path, legs=legs), MONDAY, shape_half_life_weeks=10
    )
    predicted = dict(
        rows_of(result_df.filter("predicted_legs > 0"), "hour", "predicted_legs")
    )
    assert predicted == {
        timestamp_at(0): approx(predicted[timestamp_at(60)] / 4),
        timestamp_at(60): predicted[timestamp_at(60)],
    }


def test_reconcile_archive(spark, tmp_path):
    statuses = [
        "job_differs",
        "job_missing",
        "legs_differ",
        "legs_missing",
        "match",
        "not_loaded",
    ]
    archived = [{"run_date": MONDAY, "line": line(name)} for name in statuses]
    archived += [
        {"run_date": date(2024, 4, 30), "line": text}
        for text in (line("match", driver_id="a"), "{")
    ]
    jobs = [
        as_stored("job_differs", driver_id="e"),
        *map(as_stored, ("legs_differ", "legs_missing", "match")),
    ]
    legs = [
        row
        for name in ("job_differs", "job_missing", "match")
        for row in make_leg_rows(name)
    ]
    data_dir = write_tables(
        tmp_path,
        jobs=jobs,
        legs=legs + make_leg_rows("legs_differ", 3),
        good_archive=archived,
    )
    result_df = archives.reconcile_archive(spark, data_dir)
    assert rows_of(result_df) == [
        (name, 1 + (name == "match"), name) for name in statuses
    ]


def test_bad_archive_triage(spark, tmp_path):
    truncated = line("a")[:-1]
    extra_member = line("a", note=1)
    bad_timing = line("b", end_time=timestamp_at(-1).isoformat())
    rejected = [
        {"run_date": MONDAY, "line": text}
        for text in (None, "", truncated, extra_member, extra_member, bad_timing)
    ]
    result_df = archives.bad_archive_triage(
        spark, write_tables(tmp_path, jobs=[job("a")], bad_archive=rejected)
    )
    assert rows_of(result_df.drop("run_date")) == [
        ("", 2, "syntax", None, False),
        (truncated, 1, "syntax", None, False),
        (extra_member, 2, "schema", "a", True),
        (bad_timing, 1, "timings", "b", False),
    ]


def test_batch_duplicates(spark, tmp_path):
    first_file = incoming(
        line("a", driver_id="z"),
        line("a"),
        line("a"),
        line("b"),
        line("b", note=1),
        line("c"),
    )
    second_file = incoming(
        line("a", driver_id="a"), line("c"), file_name="b.txt", first_id=10
    )
    result_df = lines.batch_duplicates(
        spark,
        write_tables(
            tmp_path, jobs=[job("c")], incoming_lines=first_file + second_file
        ),
    )
    assert rows_of(result_df) == [("a", 4, 3, 2, 1, False), ("c", 2, 1, 2, 5, True)]


def test_constraint_audit(spark, tmp_path):
    incoming_rows = incoming(
        line("a"),
        line("b", driver_id="é" * 256, end_coordinate=[None, 1]),
        line("c" * 254, num_legs=1),
    )
    data_dir = write_tables(
        tmp_path, jobs=[job("a")], legs=[leg("a", 2)], incoming_lines=incoming_rows
    )
    result_df = lines.constraint_audit(spark, data_dir)
    assert result_df.count() == 27
    assert rows_of(result_df.filter("violations > 0")) == [
        ("jobs", "driver_id", "max_length", 1, 4),
        ("jobs", "end_xcoord", "not_null", 1, 4),
        ("jobs", "job_id", "primary_key", 1, 4),
        ("legs", "leg_id", "max_length", 1, 6),
        ("legs", "leg_id", "primary_key", 1, 6),
    ]


def test_landing_delay(spark, tmp_path):
    early_start = {"start_time": "2024-04-01", "num_legs": 1}
    early_stop = {
        "arrive_time": "2024-04-01",
        "leave_time": "2024-04-01",
        "type": "LOAD",
        "coordinate": [1, 1],
    }
    texts = [
        line(
            end_time=timestamp_at(MINUTES_PER_DAY - 60 * hours).isoformat(),
            leg_1=early_stop,
            **early_start,
        )
        for hours in (-1, 2, 24, 25)
    ]
    result_df = lines.landing_delay(
        spark, write_tables(tmp_path, incoming_lines=incoming(*texts, "{"))
    )
    assert rows_of(result_df) == [(date(2024, 4, 30), 4, 13 * 3600, 25 * 3600, 1)]


def test_job_version_changes(spark, tmp_path):
    reformatted_line = line(
        "a", end_time=timestamp_at(600).isoformat() + "+00:00"
    ).replace("40.5", "4.05e1")
    incoming_rows = incoming(
        reformatted_line,
        line("a", driver_id="D"),
        line("a", num_legs=1),
        line("b", num_legs=1),
        line("b"),
    )
    data_dir = write_tables(
        tmp_path,
        jobs=[as_stored("a")],
        legs=make_leg_rows("a"),
        incoming_lines=incoming_rows,
    )
    result_df = lines.job_version_changes(spark, data_dir)
    assert rows_of(
        result_df.groupBy("line_id", "leg", "change", "already_stored").count()
    ) == [
        (1, 0, "changed", True, 1),
        (2, 2, "removed", True, 5),
        (4, 2, "added", False, 5),
    ]
    values = rows_of(
        result_df.filter("member IN ('driver_id', 'xcoord')"),
        "line_id",
        *result_df.columns[5:-1],
    )
    assert values == [
        (1, "d", "D", *[None] * 4),
        (2, *[None] * 4, 40.02, None),
        (4, *[None] * 5, 40.02),
    ]
