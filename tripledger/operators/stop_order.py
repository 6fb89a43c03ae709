"""Optimise the stop order of each trip to shorten its route, vectorised across trips.

Cargo must be loaded and unloaded in the driven order, so stops may only be reordered within a run (consecutive
stops of the same type). Dynamic programming over subsets (Held and Karp, 1962) finds the shortest route, run by
run. A run too long to solve exactly is first improved by 3-opt local search, then split into shorter runs.
"""

import sys
from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, collect_list, sort_array, struct

from tripledger.functions.geo import (
    EARTH_RADIUS_KM,
    JOB_END,
    JOB_START,
    STOP,
    has_gps_fix,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MAX_EXACT_RUN_LENGTH = 10
_TRIPS_PER_BATCH = 512
_MIN_GAIN_KM = 1e-9


def optimise_stop_orders(jobs: DataFrame, legs: DataFrame) -> DataFrame:
    """Return each job's ``driven_km``, an optimised ``planned_order`` of leg numbers and its ``planned_km``.

    Only jobs with legs and a GPS fix at every point are included. ``planned_km`` never exceeds ``driven_km``.
    """
    stops = legs.groupBy("job_id").agg(
        sort_array(collect_list(struct("leg", "type", *STOP))).alias("stops"),
        bool_and(has_gps_fix(STOP)).alias("has_fixes"),
    )
    trips = jobs.filter(has_gps_fix(JOB_START) & has_gps_fix(JOB_END)).join(
        stops.filter("has_fixes"), "job_id"
    )
    routes = trips.selectExpr(
        "job_id",
        "driver_id",
        "stops.leg AS numbers",
        "transform(stops, stop -> stop.type = 'LOAD') AS loads",
        *(
            f"concat(array(start_{axis}), stops.{axis}, array(end_{axis})) AS {axis}"
            for axis in STOP
        ),
    )
    return routes.mapInArrow(
        _optimise_batches,
        "job_id string, driver_id string, driven_km double, planned_order array<int>, planned_km double",
    )


def _optimise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        stop_counts = batch["numbers"].value_lengths().to_numpy()
        for num_stops in np.unique(stop_counts).tolist():
            trip_idx = np.flatnonzero(stop_counts == num_stops)
            for offset in range(0, len(trip_idx), _TRIPS_PER_BATCH):
                yield _optimise_same_size_trips(
                    batch.take(trip_idx[offset : offset + _TRIPS_PER_BATCH])
                )


def _optimise_same_size_trips(trips: pa.RecordBatch) -> pa.RecordBatch:
    leg_numbers, is_load, latitudes, longitudes = (
        trips[name].flatten().to_numpy(zero_copy_only=False).reshape(len(trips), -1)
        for name in ("numbers", "loads", "xcoord", "ycoord")
    )
    dist_km = _haversine_matrices(np.radians(latitudes), np.radians(longitudes))
    driven = np.tile(np.arange(latitudes.shape[1]), (len(trips), 1))
    positions = np.arange(is_load.shape[1])
    pos_in_run = positions - np.maximum.accumulate(
        positions * np.diff(is_load, prepend=is_load[:, :1]), axis=1
    )

    planned, has_long_run = (
        driven.copy(),
        pos_in_run.max(axis=1) >= _MAX_EXACT_RUN_LENGTH,
    )
    if has_long_run.any():
        planned[has_long_run] = _apply_local_search(
            dist_km[has_long_run],
            np.cumsum(pos_in_run[has_long_run] == 0, axis=1),
            *_enumerate_moves(len(positions)),
        )
    planned = _optimise_within_runs(
        dist_km, planned, np.cumsum(pos_in_run % _MAX_EXACT_RUN_LENGTH == 0, axis=1)
    )

    row_idx = np.arange(len(trips))[:, None]
    driven_km, planned_km = (
        dist_km[row_idx, route[:, :-1], route[:, 1:]].sum(axis=1)
        for route in (driven, planned)
    )
    no_gain = planned_km > driven_km - _MIN_GAIN_KM
    planned[no_gain], planned_km[no_gain] = driven[no_gain], driven_km[no_gain]
    order = pa.FixedSizeListArray.from_arrays(
        pa.array(leg_numbers[row_idx, planned[:, 1:-1] - 1].ravel()),
        leg_numbers.shape[1],
    )
    columns = {
        "driven_km": driven_km,
        "planned_order": order.cast(pa.list_(pa.int32())),
        "planned_km": planned_km,
    }
    return pa.record_batch(
        {"job_id": trips["job_id"], "driver_id": trips["driver_id"], **columns}
    )


def _optimise_within_runs(
    dist_km: np.ndarray, routes: np.ndarray, run_ids: np.ndarray
) -> np.ndarray:
    """Reorder the stops within each run, tracking the shortest route that ends at each stop of the current run."""
    costs = np.where(np.arange(dist_km.shape[1]) == 0, 0.0, np.inf) * np.ones(
        (len(dist_km), 1)
    )
    best_routes = np.repeat(routes[:, None], dist_km.shape[1], axis=1)
    for run_id in range(1, run_ids.max() + 1):
        run_lengths = (run_ids == run_id).sum(axis=1)
        run_starts = (run_ids < run_id).sum(axis=1) + 1
        for run_length in np.unique(run_lengths[run_lengths > 0]):
            trip_idx = np.flatnonzero(run_lengths == run_length)
            row_idx = trip_idx[:, None]
            positions = run_starts[trip_idx, None] + np.arange(run_length)
            stops = routes[row_idx, positions]
            entry_costs = costs[row_idx] + dist_km[row_idx, stops]
            total_costs, orders = _find_best_run_orders(
                entry_costs.min(axis=2),
                dist_km[row_idx[..., None], stops[..., None], stops[:, None]],
            )

            extended_routes = best_routes[
                row_idx,
                np.take_along_axis(entry_costs.argmin(axis=2), orders[..., 0], axis=1),
            ]
            np.put_along_axis(
                extended_routes,
                positions[:, None],
                np.take_along_axis(stops[:, None], orders, axis=2),
                axis=2,
            )
            costs[trip_idx] = np.inf
            costs[row_idx, stops], best_routes[row_idx, stops] = (
                total_costs,
                extended_routes,
            )
    return best_routes[np.arange(len(dist_km)), (costs + dist_km[:, -1]).argmin(axis=1)]


def _find_best_run_orders(
    entry_km: np.ndarray, dist_km: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the length and stop order of the shortest path through a run, per trip and final stop (Held-Karp)."""
    row_idx = np.arange(len(dist_km))[:, None]
    stops = np.arange(dist_km.shape[1])
    subsets = np.arange(1 << len(stops))
    costs = np.full((len(dist_km), len(subsets), len(stops)), np.inf)
    costs[:, 1 << stops, stops] = entry_km
    for subset_size, last_stop in product(range(2, len(stops) + 1), stops):
        visited = subsets[
            (np.bitwise_count(subsets) == subset_size) & (subsets >> last_stop & 1 == 1)
        ]
        costs[:, visited, last_stop] = (
            costs[:, visited ^ (1 << last_stop)] + dist_km[:, None, last_stop]
        ).min(axis=2)

    reversed_path = [np.tile(stops, (len(dist_km), 1))]
    remaining = subsets[-1]
    for _ in stops[1:]:
        remaining = remaining ^ (1 << reversed_path[-1])
        reversed_path.append(
            (costs[row_idx, remaining] + dist_km[row_idx, reversed_path[-1]]).argmin(
                axis=2
            )
        )
    return costs[:, -1], np.stack(reversed_path[::-1], axis=2)


def _apply_local_search(
    dist_km: np.ndarray,
    run_ids: np.ndarray,
    orders: np.ndarray,
    cuts: np.ndarray,
    new_edges: np.ndarray,
) -> np.ndarray:
    """Apply each trip's best 3-opt move until none shortens the route. ``run_ids`` gives the run of each stop."""
    routes = np.tile(np.arange(dist_km.shape[1]), (len(dist_km), 1))
    active = np.arange(len(dist_km))
    is_allowed = run_ids[:, cuts[:, 0] - 1] == run_ids[:, cuts[:, -1] - 2]
    while len(active):
        route = routes[active]
        ordered_km = dist_km[
            active[:, None, None], route[:, :, None], route[:, None, :]
        ]
        gains = (
            ordered_km[:, cuts - 1, cuts]
            - ordered_km[:, new_edges[..., 0], new_edges[..., 1]]
        ).sum(axis=2) * is_allowed[active]
        has_gain = gains.max(axis=1) > _MIN_GAIN_KM
        active = active[has_gain]
        routes[active] = np.take_along_axis(
            route[has_gain], orders[gains[has_gain].argmax(axis=1)], axis=1
        )
    return routes


def _enumerate_moves(num_stops: int) -> tuple[np.ndarray, ...]:
    """Enumerate the 3-opt moves: two adjacent subpaths of a route are swapped, reversed or both.

    Each move consists of the new order of the points, the three positions that it cuts before, and the three edges
    that it adds.
    """
    points, moves = list(range(num_stops + 2)), {}
    for start, middle, end in combinations(range(1, num_stops + 2), 3):
        for left in (points[start:middle], points[start:middle][::-1]):
            for right in (points[middle:end], points[middle:end][::-1]):
                for first, second in ((left, right), (right, left)):
                    new_edges = [
                        (start - 1, first[0]),
                        (first[-1], second[0]),
                        (second[-1], end),
                    ]
                    moves.setdefault(
                        (*points[:start], *first, *second, *points[end:]),
                        ((start, middle, end), new_edges),
                    )
    return np.array(list(moves)), *map(np.array, zip(*moves.values(), strict=True))


def _haversine_matrices(latitudes: np.ndarray, longitudes: np.ndarray) -> np.ndarray:
    """Return each trip's matrix of pairwise great-circle distances in km, using the haversine formula."""
    sin_half_dlat, sin_half_dlon = (
        np.sin((angles[:, :, None] - angles[:, None, :]) / 2)
        for angles in (latitudes, longitudes)
    )
    haversine = (
        sin_half_dlat**2
        + np.cos(latitudes)[:, :, None]
        * np.cos(latitudes)[:, None, :]
        * sin_half_dlon**2
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(haversine.clip(0, 1)))
