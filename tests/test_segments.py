"""Tests for segments and the classic metrics, using trips small enough to verify by hand."""

import math

import pytest
from pytest import approx

from tests.support import make_dataframe, job, leg, rows_of
from tripledger.operators import classic
from tripledger.operators.segments import (
    build_classic_segments,
    driver_stops,
    build_measurable_segments,
    build_segments,
)


@pytest.fixture
def tables(spark):
    return lambda jobs, legs: (
        make_dataframe(spark, "jobs", jobs),
        make_dataframe(spark, "legs", legs),
    )


def test_trip_has_one_more_segment_than_legs_despite_leg_number_gaps(tables):
    legs = [
        leg("a", 2, 60, 90, (43, 64)),
        leg("a", 10, 120, 480, (43, 60)),
        leg("orphan", 1),
    ]
    segments = build_segments(*tables([job("a"), job("no legs")], legs))
    assert rows_of(segments, "end_leg_id", "travel_seconds", "dist", "speed") == [
        (2, 3600, 5, 5),
        (10, 1800, 4, 8),
        (999, 7200, 3, 1.5),
    ]


def test_classic_segments_connect_every_leg_to_end_and_start_only_to_leg_one(tables):
    legs = [leg("a", 2, 60, 90, (43, 64)), leg("a", 10, 120, 480, (43, 60))]
    assert rows_of(
        build_classic_segments(*tables([job("a")], legs)),
        "leg",
        "end_leg_id",
        "dist",
        "hours",
    ) == [
        (2, 2, None, None),
        (2, 999, 5, 8.5),
        (10, 10, 4, 0.5),
        (10, 999, 3, 2),
    ]


def test_classic_hours_are_truncated_toward_zero_to_whole_minutes(tables):
    arrivals = {"under a minute": 0.99, "backward": -1.5, "just backward": -0.5}
    legs = [
        leg(job_id, 1, minutes, position=(41, 60))
        for job_id, minutes in arrivals.items()
    ]
    segments = build_classic_segments(*tables(map(job, arrivals), legs)).filter(
        "end_leg_id = 1"
    )
    assert rows_of(segments, "job_id", "hours", "speed") == [
        ("backward", -1 / 60, -60),
        ("just backward", 0, None),
        ("under a minute", 0, None),
    ]


def test_segment_km_is_great_circle_distance(tables):
    legs = [leg("a", 1, position=(41, 60)), leg("a", 2, 80, 90, (-41, -120))]
    northbound, antipodal, _ = rows_of(
        build_segments(*tables([job("a")], legs)), "end_leg_id", "km"
    )
    assert northbound[1] == approx(6371 * math.pi / 180)
    assert antipodal[1] == approx(6371 * math.pi)


def test_measurable_segments_require_positive_duration_and_two_gps_fixes(tables):
    legs = [
        leg("a", 1, 0, 10),
        leg("a", 2, 20, 30, (0, 0)),
        leg("a", 3, 40, 50, (0, 60)),
        leg("a", 4, 60, 601),
    ]
    assert rows_of(
        build_measurable_segments(*tables([job("a")], legs)), "end_leg_id"
    ) == [(4,)]


def test_ranking_breaks_ties_by_driver_id_in_ascending_byte_order(tables):
    ids = ["", "B", "a", "a ", "￮", "🚚"]
    stops = driver_stops(
        *tables([job(name, name) for name in ids], [leg(name, 1) for name in ids])
    )
    for longest_first in (False, True):
        ranking = classic.rank_by_work_time(
            classic.mean_work_time_by_driver(stops), longest_first, limit=5
        )
        assert rows_of(ranking, "place", "driver_id") == list(enumerate(ids[:5], 1))
