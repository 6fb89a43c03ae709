"""Tests that skew-handling operators return the same results whether or not large groups are split."""

from collections import defaultdict
from datetime import timedelta
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import count
from pytest import approx

from tests.support import (
    assert_matches_sql,
    timestamp_at,
    make_dataframe,
    job,
    get_physical_plan,
    rows_of,
    get_last_shuffle_bytes,
)
from tripledger.operators.intervals import hourly_concurrency, sessionise_shifts
from tripledger.operators.quantiles import exact_quantiles
from tripledger.operators.skew import GroupLookup, with_running_totals
from tripledger.plans import drivers, drivers_sql

pytestmark = pytest.mark.usefixtures("as_if_large")

QUANTILES = {"lowest": 0, "q1": 0.25, "median": 0.5, "p90": 0.9, "highest": 1}


@pytest.mark.parametrize("max_gathered", [0, 50, 10_000])
def test_quantiles_are_exact_for_any_large_group_threshold(spark, max_gathered):
    rng = Random(1)
    groups = {
        "hot": [rng.gauss(0, 1) for _ in range(1000)],
        "mostly one value": [5.0] * 400 + [rng.uniform(0, 10) for _ in range(301)],
        "close together": [1 + rng.randrange(5000) * 2.0**-52 for _ in range(500)],
        "far apart": [
            rng.choice([-1, 0, 1]) * 10.0 ** rng.randrange(-300, 300)
            for _ in range(401)
        ],
        "two values": [1.0, 2.0] * 100,
        "with nulls": [None] * 100 + [float(k) for k in range(60)],
        "only nulls": [None] * 3,
        **{
            str(size): [rng.random() for _ in range(size)] for size in (1, 2, 3, 50, 51)
        },
    }
    records = [{"k": k, "v": v} for k, values in groups.items() for v in values]
    df = spark.createDataFrame(pa.Table.from_pylist(records))
    result = exact_quantiles(
        df, ["k"], "v", QUANTILES, [count("*").alias("n")], max_gathered
    )
    actual = {key: stats for key, *stats in rows_of(result, "k", "n", *QUANTILES)}
    assert actual.keys() == groups.keys()
    for key, values in groups.items():
        non_null = [value for value in values if value is not None]
        if non_null:
            assert actual[key] == approx(
                [len(values), *np.quantile(non_null, list(QUANTILES.values()))],
                rel=1e-14,
            )
        else:
            assert actual[key] == [len(values), *[None] * len(QUANTILES)]


def test_running_totals_accumulate_across_slices(spark):
    df = spark.range(900).selectExpr(
        "IF(id < 700, 5, id % 10) AS k", "id * 37 % 900 AS place", "id - 450 AS amount"
    )
    expected_totals = defaultdict(int)
    result = rows_of(with_running_totals(df, ["k"], ["place"], {"total": "amount"}))
    assert len(result) == 900
    for key, _, amount, total in result:
        expected_totals[key] += amount
        assert total == expected_totals[key]


def test_quantiles_do_not_shuffle_large_group_to_single_task(spark):
    df = spark.range(200_000).selectExpr("0 AS k", "sqrt(id) AS v")
    medians = exact_quantiles(df, ["k"], "v", {"median": 0.5}, max_gathered=2000)
    assert medians.collect()[0].median == approx(
        np.median(np.sqrt(np.arange(200_000))), rel=1e-15
    )
    assert 0 < get_last_shuffle_bytes(medians) < 2000 * 50


@pytest.mark.parametrize("keep_unmatched", [False, True])
def test_lookup_too_large_to_broadcast_matches_regular_join(spark, keep_unmatched):
    df = spark.range(300).selectExpr("id", "IF(id < 100, 0, id DIV 2) AS k")
    lookup_df = df.filter("k != 77").groupBy("k").count()
    joined_df = GroupLookup(lookup_df, ["k"], "count", max_bytes=640).join(
        df, keep_unmatched
    )
    assert rows_of(joined_df) == rows_of(
        df.join(lookup_df, "k", "left" if keep_unmatched else "inner")
    )
    assert "SortMergeJoin" in get_physical_plan(joined_df)


def test_overlaps_are_counted_across_slices(spark, awkward_dir):
    assert_matches_sql(
        drivers.driver_job_overlaps(spark, awkward_dir),
        drivers_sql.DRIVER_JOB_OVERLAPS,
        awkward_dir,
    )


def test_shift_ends_only_when_gap_since_latest_end_time_exceeds_threshold(spark):
    intervals = [
        (0, 500),
        (10, 20),
        (300, 290),
        (530, 540),
        (570.001, 560),
        (600.001, 610),
    ]
    jobs = make_dataframe(
        spark,
        "jobs",
        [job(str(start), start=start, end=end) for start, end in intervals],
    )
    assert rows_of(sessionise_shifts(jobs, timedelta(minutes=30))) == [
        ("d", timestamp_at(0), timestamp_at(540), 4),
        ("d", timestamp_at(570.001), timestamp_at(610), 2),
    ]


def test_concurrency_spans_hours_without_events_and_adjacent_jobs_do_not_overlap(spark):
    intervals = [(30, 240), (45, 60), (60, 70), (70, 80), (400, 400), (480, 480.001)]
    jobs = make_dataframe(
        spark,
        "jobs",
        [job(str(start), start=start, end=end) for start, end in intervals],
    )
    expected = [(0, 2, 2), (60, 3, 2), (120, 1, 1), (180, 1, 1), (480, 1, 1)]
    assert rows_of(hourly_concurrency(jobs)) == [
        (timestamp_at(minute), *counts) for minute, *counts in expected
    ]
