"""Tests that approximate aggregates stay within their documented error bounds."""

import math

from tests.support import job, rows_of, run_sql, write_tables
from tripledger.plans import drivers, speed, volume
from tripledger.plans.shared_sql import STOPS_CTE, drives_cte


def sorted_values(data_dir: str, table: str, key: str, value: str) -> dict:
    sql = f"WITH {STOPS_CTE}, {drives_cte()} SELECT {key}, list({value} ORDER BY {value}) FROM {table} GROUP BY 1"
    return dict(tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist())


def assert_near_rank(
    estimate: float, values: list[float], quantile: float, rank_error: float
) -> None:
    min_rank = max(math.floor((quantile - rank_error) * len(values)), 1)
    max_rank = min(math.ceil((quantile + rank_error) * len(values)) + 1, len(values))
    assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def assert_active_drivers_are_near(rows: list[tuple], data_dir: str) -> None:
    drivers_by_day = sorted_values(data_dir, "jobs", "start_time::DATE", "driver_id")
    assert [row[:2] for row in rows] == sorted(
        (day, len(ids)) for day, ids in drivers_by_day.items()
    )
    for day, _, *estimates in rows:
        for window_days, estimate in zip((1, 7, 30), estimates, strict=True):
            active_ids = {
                driver_id
                for job_day, ids in drivers_by_day.items()
                if 0 <= (day - job_day).days < window_days
                for driver_id in ids
            }
            assert abs(estimate - len(active_ids)) <= 0.05 * len(active_ids)


def test_driver_medians_are_within_error_bounds(spark, any_dir):
    work_seconds = sorted_values(any_dir, "driver_stops", "driver_id", "work_seconds")
    speeds = sorted_values(any_dir, "measurable", "driver_id", "speed")
    rows = rows_of(drivers.approx_driver_medians(spark, any_dir))
    assert [row[:3] for row in rows] == sorted(
        (driver_id, len(work_seconds[driver_id]), len(speeds.get(driver_id, ())))
        for driver_id in work_seconds
    )
    for driver_id, _, num_segments, median_work, median_speed in rows:
        assert_near_rank(median_work, work_seconds[driver_id], 0.5, 0.01)
        if num_segments:
            assert_near_rank(median_speed, speeds[driver_id], 0.5, 0.01)
        else:
            assert median_speed is None


def test_speed_percentiles_are_within_error_bounds(spark, any_dir):
    speeds = sorted_values(any_dir, "measurable", "hour(arrive_time)", "kmh")
    rows = rows_of(speed.approx_speed_percentiles(spark, any_dir))
    assert [row[:2] for row in rows] == sorted(
        (hour, len(values)) for hour, values in speeds.items()
    )
    for hour, _, *estimates in rows:
        assert estimates == sorted(estimates)
        # Round because sin() in Spark and DuckDB differs in the least significant bits.
        values = [round(value, 6) for value in speeds[hour]]
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert_near_rank(round(estimate, 6), values, quantile, 0.002)


def test_active_driver_counts_are_within_error_bounds(spark, any_dir):
    assert_active_drivers_are_near(
        rows_of(volume.approx_active_drivers(spark, any_dir)), any_dir
    )


def test_high_cardinality_estimates_ignore_duplicate_drivers_and_row_order(
    spark, tmp_path
):
    jobs = [job(str(k), str(k % 9000), start=k % 2 * 1440) for k in range(12_000)]
    duplicated_jobs = [
        {**row, "job_id": f"{row['job_id']} again"} for row in reversed(jobs)
    ] + jobs
    data_dir = write_tables(tmp_path / "once", jobs=jobs)
    baseline = rows_of(volume.approx_active_drivers(spark, data_dir))
    with_duplicates = rows_of(
        volume.approx_active_drivers(
            spark, write_tables(tmp_path / "twice", jobs=duplicated_jobs)
        )
    )
    assert_active_drivers_are_near(baseline, data_dir)
    assert [row[2:] for row in baseline] == [row[2:] for row in with_duplicates]
