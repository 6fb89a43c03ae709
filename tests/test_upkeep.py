"""Tests for jobs that modify stored tables and outputs, covering idempotency and preservation of unaffected data."""

import json
import os
from datetime import date

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    add_file,
    assert_matches_sql,
    make_dataframe,
    incoming,
    job,
    leg,
    line,
    rows_of,
    stop,
    make_trip,
    unreadable,
    write_tables,
)
from tripledger.ingest.batch import archive_only, load_only
from tripledger.ingest.repairs import apply_corrections, reload_repaired
from tripledger.ingest.retention import compact, expire
from tripledger.ingest.totals import daily_driver_totals, refresh_totals
from tripledger.operators.validation import Rules
from tripledger.plans import classic, classic_sql, upkeep
from tripledger.sources.tables import Table
from tripledger.sources.warehouse import Warehouse, WriteConflictError, read_trips


@pytest.fixture
def warehouse(spark, tmp_path):
    add_file(tmp_path, "jobs", [job("a", "ann"), job("b", "bob"), job("no legs", "cy")])
    add_file(
        tmp_path,
        "legs",
        [leg("a", 1), leg("a", 2), leg("a", 3), leg("b", 1), leg("orphan", 1)],
    )
    return Warehouse(spark, str(tmp_path))


def make_lines_df(spark, *texts):
    return make_dataframe(spark, "incoming_lines", incoming(*texts))


@pytest.mark.parametrize("load", [upkeep.backfill_from_archive])
def test_load_is_idempotent(spark, awkward_dir, tmp_path, load):
    target_warehouse = Warehouse(spark, str(tmp_path))
    assert not load(spark, awkward_dir, str(tmp_path)).isEmpty()
    batches = [table.batches() for table in target_warehouse.trip_tables()]
    assert load(spark, awkward_dir, str(tmp_path)).isEmpty()
    assert [table.batches() for table in target_warehouse.trip_tables()] == batches


def test_backfill_quarantines_unloadable_lines_once(spark, tmp_path):
    # The concatenated line is synthetic test data.
    texts = [line("a") + line("b"), line("c", driver_id="x" * 256)] * 2
    data_dir = write_tables(
        tmp_path / "data",
        good_archive=[{"run_date": date(2024, 4, 1), "line": t} for t in texts],
    )
    for _ in range(2):
        upkeep.backfill_from_archive(spark, data_dir, str(tmp_path / "out"))
    quarantine_df = Warehouse(spark, str(tmp_path / "out")).quarantine.read()
    assert rows_of(quarantine_df, "reason", "line") == [
        ("syntax", texts[0]),
        ("unloadable", texts[1]),
    ]


def test_correction_removes_stale_legs_and_is_idempotent(spark, warehouse):
    batch_df = make_lines_df(spark, line("a", num_legs=1), line("orphan"))
    assert rows_of(apply_corrections(batch_df, warehouse)) == [
        ("a", "updated"),
        ("orphan", "inserted"),
    ]
    assert rows_of(warehouse.legs.read(), "leg_id") == [
        ("a_1",),
        ("b_1",),
        ("orphan_1",),
        ("orphan_2",),
    ]
    files_before = [table.read().inputFiles() for table in warehouse.trip_tables()]
    assert rows_of(apply_corrections(batch_df, warehouse)) == [
        ("a", "unchanged"),
        ("orphan", "unchanged"),
    ]
    assert [
        table.read().inputFiles() for table in warehouse.trip_tables()
    ] == files_before


def test_correction_writes_only_affected_trip_and_last_write_wins(
    spark, warehouse, tmp_path
):
    add_file(tmp_path, "jobs", [job(str(i)) for i in range(5000)])
    files_before = set(tmp_path.rglob("part-*.parquet"))
    apply_corrections(make_lines_df(spark, line("a", num_legs=4)), warehouse)
    written_df = spark.read.schema("job_id string").parquet(
        *map(str, set(tmp_path.rglob("part-*.parquet")) - files_before)
    )
    assert rows_of(written_df) == [("a",)] * 5

    apply_corrections(
        make_lines_df(spark, line("a", num_legs=1, driver_id="last"), line("new")),
        warehouse,
    )
    assert (
        load_only(
            make_lines_df(spark, line("a"), line("new", num_legs=3)), warehouse, "later"
        ).num_known
        == 2
    )
    for _ in range(2):
        jobs_df, legs_df = (
            df.filter("job_id IN ('a', 'new')")
            for df in read_trips(spark, warehouse.table_dir)
        )
        stops = rows_of(jobs_df.join(legs_df, "job_id"), "leg_id", "driver_id")
        assert stops == [("a_1", "last"), ("new_1", "d"), ("new_2", "d")]
        compact(warehouse)
    assert not warehouse.jobs.corrections


def test_correction_is_atomic_across_tables(spark, warehouse, monkeypatch):
    original_parquet = DataFrameWriter.parquet

    def fail_on_legs(writer, path):
        if path.endswith("legs.parquet"):
            raise OSError("disk full")
        original_parquet(writer, path)

    rows_before = [rows_of(df) for df in read_trips(spark, warehouse.table_dir)]
    monkeypatch.setattr(DataFrameWriter, "parquet", fail_on_legs)
    with pytest.raises(OSError, match="disk full"):
        apply_corrections(make_lines_df(spark, line("a")), warehouse)
    assert [rows_of(df) for df in read_trips(spark, warehouse.table_dir)] == rows_before


def test_compaction_preserves_rows_and_allows_subsequent_loads(spark, warehouse):
    load_only(make_lines_df(spark, line("x")), warehouse, "first")
    rows_before = [rows_of(table.read()) for table in warehouse.trip_tables()]
    compact(warehouse)
    assert [rows_of(table.read()) for table in warehouse.trip_tables()] == rows_before
    assert len(warehouse.legs.read().inputFiles()) == 1
    report = load_only(make_lines_df(spark, line("x"), line("y")), warehouse, "second")
    assert (report.num_known, report.num_added) == (1, 1)


def test_compaction_merges_archives_and_batch_replay_stays_idempotent(spark, warehouse):
    for batch in ("first", "second"):
        archive_only(make_lines_df(spark, line(batch), "{"), warehouse, batch)
    compact(warehouse)
    for batch in ("second", "third"):
        archive_only(make_lines_df(spark, line(batch), "{"), warehouse, batch)
    assert rows_of(warehouse.good_archive.read(), "line") == [
        (line(name),) for name in ("first", "second", "third")
    ]
    assert len(
        warehouse.bad_archive.read_history().inputFiles()
    ) == 1 and warehouse.bad_archive.batches() == ["third"]


def test_expiry_moves_whole_trips_on_retry_and_prevents_reingestion(
    spark, warehouse, tmp_path, monkeypatch
):
    add_file(tmp_path, "legs", [leg("b", 2, leave=960)])
    cutoff_date = date(2024, 4, 30)

    def fail(*args, **kwargs):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "replace_trips", fail)
        expire(warehouse, cutoff_date)
    assert warehouse.expired_ids().isEmpty()

    expire(warehouse, cutoff_date)
    compact(warehouse)
    state = warehouse.state()
    expire(warehouse, cutoff_date)
    resent_df = make_lines_df(spark, line("a"), line("no legs"), line("orphan"))
    load_only(resent_df, warehouse, "without index")
    refresh_totals(warehouse)
    load_only(resent_df, warehouse, "with index")
    apply_corrections(resent_df, warehouse)
    assert warehouse.state() == state
    assert rows_of(warehouse.legs.read(), "leg_id") == [("b_1",), ("b_2",)]
    expired_jobs = [job("a", "ann"), job("no legs", "cy")]
    assert rows_of(warehouse.cold("jobs").read()) == [
        tuple(row.values()) for row in expired_jobs
    ]
    assert rows_of(warehouse.cold("legs").read(), "leg_id") == [
        ("a_1",),
        ("a_2",),
        ("a_3",),
        ("orphan_1",),
    ]


def test_lines_with_format_violations_are_repaired_and_loaded_once(spark, tmp_path):
    # The invalid lines are synthetic test data.
    repairable_fields = {
        "start_state": " loaded ",
        "end_coordinate": ["4.05e1", "60.5"],
        'no"te': None,
    }
    cases = [
        (
            line("né\n", leg_2=stop(2, type="Load", by="me"), **repairable_fields),
            ("loaded", "né\n", True, 2),
        ),
        (line("twice", note=2), ("duplicate", "twice", False, 0)),
        (line("twice", note=1), ("loaded", "twice", True, 2)),
        (line("sound", note=1), ("known", "sound", False, 0)),
        (line("job only", note=1), ("loaded", "job only", False, 2)),
    ]
    unrepairable = [
        None,
        "[]",
        "{",
        line(leg_03=stop(3)),
        line(end_state="\tLOADED"),
        line(driver_id=7),
        line("s\ud800"),
    ]
    unrepairable += [
        line(end_coordinate=[item, 1])
        for item in (" 1", "+1", "01", "1e999", "NaN", None)
    ]
    texts = [text for text, _ in cases] + unrepairable
    data_dir = write_tables(
        tmp_path,
        jobs=[job("job only")],
        incoming_lines=incoming(*texts, *[line("sound")] * 2),
    )

    result_df = upkeep.reload_quarantine(spark, data_dir, data_dir)
    expected = [outcome for _, outcome in cases] + [
        ("unrepairable", None, False, 0)
    ] * len(unrepairable)
    assert [row[1:] for row in rows_of(result_df.drop("repaired_line"))] == expected
    assert json.loads(
        result_df.filter("line_id = 0").first().repaired_line
    ) == make_trip("né\n")

    target_warehouse = Warehouse(spark, data_dir)
    assert [
        text
        for _, text in rows_of(
            target_warehouse.records("repairs").read(), "line_id", "line"
        )
    ] == texts
    assert (
        reload_repaired(target_warehouse.quarantine.read(), target_warehouse)
        .filter("outcome = 'loaded'")
        .isEmpty()
    )
    assert [table.read().count() for table in target_warehouse.trip_tables()] == [4, 8]


@pytest.mark.parametrize("rules", Rules)
def test_rejected_trips_are_recovered_once_from_earliest_repairable_version(
    spark, tmp_path, rules
):
    # The invalid lines are synthetic test data.
    rejected = [
        (2, line("x", driver_id="first", start_state="loaded")),
        (1, line("empty truck", start_state="unloaded", leg_1=stop(1, type="UNLOAD"))),
        (1, line("job only", note=1)),
        (1, line("x", driver_id=7)),
        (3, line("x", driver_id="afterwards", note=1)),
        (1, line("sent again", driver_id="other", note=1)),
        (1, "{"),
        (1, None),
    ]
    archive = [
        {"run_date": date(2024, 4, day), "line": text} for day, text in rejected * 2
    ]
    existing_tables = {
        "jobs": [job("job only"), job("sent again")],
        "legs": [leg("sent again", 1)],
    }
    data_dir = write_tables(tmp_path, bad_archive=archive, **existing_tables)
    expected = [("x", date(2024, 4, 2), "first", True, 2, rejected[0][1])]
    if rules == Rules.STANDARD:
        expected.append(("empty truck", date(2024, 4, 1), "d", True, 2, rejected[1][1]))
        expected.append(("job only", date(2024, 4, 1), "d", False, 2, rejected[2][1]))

    assert rows_of(
        upkeep.recover_refused_trips(spark, data_dir, data_dir, rules=rules)
    ) == sorted(expected)
    assert upkeep.recover_refused_trips(
        spark, data_dir, data_dir, rules=rules
    ).isEmpty()
    jobs_df, legs_df = read_trips(spark, data_dir)
    assert {("sent again", "d"), ("x", "first")} <= set(
        rows_of(jobs_df, "job_id", "driver_id")
    )
    assert legs_df.count() == 1 + 2 * len(expected)


def test_replace_trips_rejects_stale_snapshot(spark, warehouse):
    state = warehouse.state()
    tables = read_trips(spark, warehouse.table_dir)
    load_only(make_lines_df(spark, line("x")), warehouse, "meanwhile")
    with pytest.raises(WriteConflictError):
        warehouse.replace_trips(*tables, based_on=state)
    assert ("x",) in rows_of(warehouse.jobs.read(), "job_id")


def test_load_fails_on_concurrent_compaction_and_completes_on_retry(
    spark, warehouse, monkeypatch
):
    original_append = Table.append

    def compact_before_jobs(table, df, batch):
        if table.location.endswith("/jobs"):
            compact(warehouse)
        original_append(table, df, batch)

    with monkeypatch.context() as patch, pytest.raises(WriteConflictError):
        patch.setattr(Table, "append", compact_before_jobs)
        load_only(make_lines_df(spark, line("x")), warehouse, "overtaken")
    load_only(make_lines_df(spark, line("x")), warehouse, "overtaken")
    assert [
        table.read().filter("job_id = 'x'").count() for table in warehouse.trip_tables()
    ] == [1, 2]


def test_totals_reflect_loads_and_corrections_and_rewrite_only_affected_rows(
    spark, warehouse, tmp_path
):
    def assert_up_to_date(version):
        totals = refresh_totals(warehouse)
        assert totals.version() == version
        assert rows_of(totals.read()) == rows_of(
            daily_driver_totals(*read_trips(spark, warehouse.table_dir))
        )

    assert_up_to_date(0)
    batch_df = make_lines_df(
        spark, line("no legs"), line("orphan", driver_id="ann"), line("b")
    )
    with unreadable(tmp_path.glob("*.parquet/*.parquet")):
        load_only(batch_df, warehouse, "first")
        refresh_totals(warehouse)
    assert_up_to_date(1)
    rewritten_df = spark.read.parquet(
        str(max((tmp_path / "driver_totals").glob("batch=*")))
    )
    assert rows_of(rewritten_df, "driver_id", "num_jobs", "num_stops") == [
        ("ann", 2, 4),
        ("cy", 1, 2),
    ]
    load_only(batch_df, warehouse, "again")
    assert_up_to_date(1)
    apply_corrections(batch_df, warehouse)
    assert_up_to_date(2)


def test_totals_detect_history_replaced_by_same_size_files(spark, tmp_path):
    sizes = set()
    for mtime, driver_id in enumerate(["ann", "bob"]):
        warehouse = Warehouse(spark, write_tables(tmp_path, jobs=[job("a", driver_id)]))
        os.utime(tmp_path / "jobs.parquet", (mtime, mtime))
        sizes.add((tmp_path / "jobs.parquet").stat().st_size)
        assert rows_of(refresh_totals(warehouse).read(), "driver_id") == [(driver_id,)]
    assert len(sizes) == 1


def test_publish_writes_each_report_and_overwrites_only_its_date_partition(
    spark, awkward_dir, empty_dir, tmp_path
):
    classic.publish_reports(spark, awkward_dir, output_dir=str(tmp_path))
    for data_dir in (awkward_dir, empty_dir):
        counts_df = classic.publish_reports(
            spark, data_dir, date(2024, 5, 2), str(tmp_path)
        )
    assert rows_of(counts_df.filter("num_rows > 0"), "report") == [
        ("avg_speed",),
        ("total_travel_hours",),
    ]
    for name, sql in classic_sql.PUBLISHED_REPORT_QUERIES.items():
        assert_matches_sql(
            spark.read.parquet(f"{tmp_path}/{name}/as_of=2024-05-01"), sql, awkward_dir
        )


def test_store_by_day_preserves_values_and_overwrites_only_matching_partitions(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path / "by day")
    upkeep.store_by_day(spark, awkward_dir, output_dir)
    original_rows = [rows_of(df) for df in read_trips(spark, awkward_dir)]
    assert [rows_of(df) for df in read_trips(spark, output_dir)] == original_rows
    assert_matches_sql(
        classic.peak_hours_7d(spark, output_dir), classic_sql.PEAK_HOURS_7D, awkward_dir
    )

    one_day_dir = write_tables(tmp_path / "one day", jobs=[job("only", start=1440)])
    counts_by_day = dict(
        rows_of(
            upkeep.store_by_day(spark, one_day_dir, output_dir).filter(
                "table_name = 'jobs'"
            ),
            "sdate",
            "num_rows",
        )
    )
    assert counts_by_day.pop(date(2024, 4, 30)) == 1
    assert sum(counts_by_day.values()) == sum(
        row[2].date() != date(2024, 4, 30) for row in original_rows[0]
    )


def test_store_by_day_rejects_overwriting_its_input(spark, tmp_path):
    with pytest.raises(ValueError, match="folder of their own"):
        upkeep.store_by_day(spark, write_tables(tmp_path), f"file:{tmp_path}/")
