"""Tests that planned routes are valid, match their reported length, and are near-optimal in total distance."""

import math
from functools import cache
from itertools import pairwise
from random import Random

from pytest import approx

from tests.support import job, leg, rows_of, run_sql, write_tables
from tripledger.plans.trips import stop_order_savings

TRIPS_SQL = """SELECT job_id, [start_xcoord, start_ycoord] AS start, [end_xcoord, end_ycoord] AS finish,
    list({leg: leg, type: type, position: [xcoord, ycoord]} ORDER BY leg) AS stops
FROM jobs JOIN legs USING (job_id) GROUP BY ALL
HAVING start <> [0, 0] AND finish <> [0, 0] AND bool_and([xcoord, ycoord] <> [0, 0])"""


def haversine_km(origin, destination):
    lat0, lon0, lat1, lon1 = map(math.radians, (*origin, *destination))
    haversine = (
        math.sin((lat1 - lat0) / 2) ** 2
        + math.cos(lat0) * math.cos(lat1) * math.sin((lon1 - lon0) / 2) ** 2
    )
    return 2 * 6371 * math.asin(math.sqrt(min(max(haversine, 0), 1)))


def is_valid_next_stop(stop, remaining_stops):
    return all(
        other["type"] == stop["type"] or other["leg"] > stop["leg"]
        for other in remaining_stops
    )


def shortest_route_km(trip):
    stops = trip["stops"]

    @cache
    def min_remaining_km(position, unvisited):
        if not unvisited:
            return haversine_km(position, trip["finish"])
        candidates = (
            k
            for k in unvisited
            if is_valid_next_stop(stops[k], (stops[j] for j in unvisited))
        )
        return min(
            haversine_km(position, stops[k]["position"])
            + min_remaining_km(tuple(stops[k]["position"]), unvisited - {k})
            for k in candidates
        )

    return min_remaining_km(tuple(trip["start"]), frozenset(range(len(stops))))


def test_planned_routes_are_valid_and_within_one_percent_of_optimal(spark, any_dir):
    trips = {trip["job_id"]: trip for trip in run_sql(TRIPS_SQL, any_dir).to_pylist()}
    rows = stop_order_savings(spark, any_dir).collect()
    assert sorted(row.job_id for row in rows) == sorted(trips)
    for row in rows:
        trip = trips[row.job_id]
        stops_by_leg = {str(stop["leg"]): stop for stop in trip["stops"]}
        planned = [
            stops_by_leg.pop(leg_number) for leg_number in row.planned_order.split(",")
        ]
        assert not stops_by_leg and all(
            is_valid_next_stop(stop, planned[i:]) for i, stop in enumerate(planned)
        )
        for reported_km, route in (
            (row.driven_km, trip["stops"]),
            (row.planned_km, planned),
        ):
            points = [
                trip["start"],
                *(stop["position"] for stop in route),
                trip["finish"],
            ]
            assert reported_km == approx(
                sum(haversine_km(*segment) for segment in pairwise(points))
            )
        assert row.saved_km == row.driven_km - row.planned_km >= 0
    solvable = [row for row in rows if len(trips[row.job_id]["stops"]) <= 10]
    assert sum(row.planned_km for row in solvable) <= 1.01 * sum(
        shortest_route_km(trips[row.job_id]) for row in solvable
    )


def test_shuffled_collinear_stops_are_sorted_unless_types_alternate(spark, tmp_path):
    offsets = Random(1).sample(range(1, 21), 20)
    legs = [
        leg(
            job_id,
            leg_number,
            position=(40 + offset / 100, 60.0),
            type=stop_types[leg_number % 2],
        )
        for job_id, stop_types in {
            "mixed": ("LOAD", "UNLOAD"),
            "plain": ("LOAD", "LOAD"),
        }.items()
        for leg_number, offset in enumerate(offsets, 1)
    ]
    data_dir = write_tables(
        tmp_path,
        jobs=[job(job_id, end_xcoord=41.0) for job_id in ("mixed", "plain")],
        legs=legs,
    )
    assert rows_of(stop_order_savings(spark, data_dir), "job_id", "planned_order") == [
        ("mixed", ",".join(map(str, range(1, 21)))),
        ("plain", ",".join(str(offsets.index(offset) + 1) for offset in range(1, 21))),
    ]
