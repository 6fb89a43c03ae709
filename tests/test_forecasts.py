"""Tests that the models beat simple baselines on held-out rows without data leakage."""

import math
from datetime import datetime, timedelta
from statistics import mean, median

import pytest
from pytest import approx

from tests.support import job, leg, rows_of, run_sql, write_tables
from tripledger.plans import forecasts, trips
from tripledger.plans.shared_sql import STOPS_CTE, drives_cte

DRIVES_SQL = f"WITH {drives_cte()} SELECT job_id, end_leg_id, travel_seconds FROM measurable WHERE true"
WORKED_STOPS_SQL = f"WITH {STOPS_CTE} SELECT leg_id, work_seconds FROM driver_stops WHERE work_seconds > 0"
TRAINING_END = datetime(2024, 4, 17)
FORECAST_START = datetime(2024, 4, 24)


def query_sorted_tuples(sql: str, data_dir: str) -> list[tuple]:
    return sorted(tuple(row.values()) for row in run_sql(sql, data_dir).to_pylist())


def read_rows(table_name: str, data_dir: str) -> list[dict]:
    return run_sql(f"FROM {table_name}", data_dir).to_pylist()


@pytest.mark.parametrize(
    ("model", "cases", "allowed_share"),
    [
        (forecasts.travel_time_model, DRIVES_SQL, 0.5),
        (forecasts.work_time_model, WORKED_STOPS_SQL, 0.9),
    ],
    ids=["travel", "work"],
)
def test_model_beats_training_median_on_held_out_rows(
    spark, sample_dir, model, cases, allowed_share
):
    rows = rows_of(model(spark, sample_dir))
    assert [row[:-1] for row in rows] == query_sorted_tuples(
        f"{cases} AND arrive_time >= '{TRAINING_END}'", sample_dir
    )
    baseline = median(
        row[-1]
        for row in query_sorted_tuples(
            f"{cases} AND arrive_time < '{TRAINING_END}'", sample_dir
        )
    )
    error = median(abs(actual - predicted) for *_, actual, predicted in rows)
    assert error <= allowed_share * median(
        abs(actual - baseline) for *_, actual, _ in rows
    )


@pytest.mark.parametrize(
    ("model", "table", "known", "target"),
    [
        (forecasts.travel_time_model, "jobs", "end_time", "end_time"),
        (forecasts.work_time_model, "legs", "arrive_time", "leave_time"),
    ],
    ids=["travel", "work"],
)
def test_held_out_targets_do_not_leak_into_predictions(
    spark, awkward_dir, tmp_path, model, table, known, target
):
    tables = {name: read_rows(name, awkward_dir) for name in ("jobs", "legs")}
    for row in tables[table]:
        if row[known] >= TRAINING_END:
            row[target] += timedelta(hours=5)
    before, after = (
        {row[:-2]: row[-1] for row in rows_of(model(spark, data_dir))}
        for data_dir in (awkward_dir, write_tables(tmp_path, **tables))
    )
    assert before and {key: after[key] for key in before} == approx(before)


@pytest.mark.parametrize(
    "model", [forecasts.travel_time_model, forecasts.work_time_model]
)
def test_predictions_are_finite_and_positive_without_training_data(
    spark, tmp_path, model
):
    rows = rows_of(
        model(spark, write_tables(tmp_path, jobs=[job("a")], legs=[leg("a", 1)])),
        "predicted_seconds",
    )
    assert rows and all(0 < predicted < math.inf for (predicted,) in rows)


def test_hourly_forecast_halves_error_of_recent_mean_baseline(spark, large_sample_dir):
    counts = dict(
        query_sorted_tuples(
            "SELECT date_trunc('hour', arrive_time), count(*) FROM legs GROUP BY 1",
            large_sample_dir,
        )
    )
    hours = [FORECAST_START + timedelta(hours=k) for k in range(168)]
    rows = rows_of(forecasts.hourly_stop_forecast(spark, large_sample_dir))
    assert [row[:2] for row in rows] == [(hour, counts.get(hour, 0)) for hour in hours]
    baseline = mean(
        counts.get(FORECAST_START - timedelta(hours=k + 1), 0) for k in range(28 * 24)
    )
    assert (
        mean(abs(actual - predicted) for _, actual, predicted in rows)
        <= mean(abs(actual - baseline) for _, actual, _ in rows) / 2
    )


def test_hourly_forecast_extrapolates_short_periodic_history_without_leakage(
    spark, tmp_path
):
    def make_stops(hour: int, count: int) -> list[dict]:
        return [
            leg(f"{hour} {k}", 1, arrive_time=FORECAST_START + timedelta(hours=hour))
            for k in range(count)
        ]

    history = [row for hour in range(-400, 0) for row in make_stops(hour, hour % 4)]
    result = forecasts.hourly_stop_forecast(
        spark, write_tables(tmp_path, legs=history + make_stops(0, 50))
    )
    assert [row[1:] for row in rows_of(result)] == [
        (50 * (hour == 0), approx(hour % 4)) for hour in range(168)
    ]


def test_flags_injected_anomalies_with_correct_measure_and_few_false_positives(
    spark, sample_dir, tmp_path
):
    # The injected trips are synthetic and pass every rule-based check.
    injected_trips = {
        "ordinary": (leg("ordinary", 1, 20, 30, (40.1, 60)), 50),
        "highest_kmh": (leg("highest_kmh", 1, 5, 15, (40.3, 60)), 75),
        "lowest_kmh": (leg("lowest_kmh", 1, 200, 210, (40.02, 60)), 215),
        "longest_stop_seconds": (
            leg("longest_stop_seconds", 1, 20, 30, (40.1, 60)),
            1270,
        ),
    }
    jobs = read_rows("jobs", sample_dir) + [
        job(job_id, end=end) for job_id, (_, end) in injected_trips.items()
    ]
    legs = read_rows("legs", sample_dir) + [
        first_leg for first_leg, _ in injected_trips.values()
    ]
    legs.append(leg("longest_stop_seconds", 2, 45, 1245, (40.1, 60.1)))
    scores = trips.trip_anomaly_scores(
        spark, write_tables(tmp_path, jobs=jobs, legs=legs)
    )

    flagged = dict(rows_of(scores.filter("is_anomalous"), "job_id", "measure"))
    assert {job_id: flagged.get(job_id, "ordinary") for job_id in injected_trips} == {
        job_id: job_id for job_id in injected_trips
    }
    assert len(flagged) < len(jobs) / 10
    assert scores.filter("score >= 0").count() == len(jobs)


def test_empty_input_returns_no_anomaly_scores(spark, empty_dir):
    assert trips.trip_anomaly_scores(spark, empty_dir).isEmpty()
