"""Tests for folder ingestion: routing, loading, idempotency and recovery. Malformed lines are synthetic."""

import os
from datetime import date
from pathlib import Path

import pytest

from tests.support import (
    add_file,
    timestamp_at,
    incoming,
    job,
    leg,
    line,
    losing_shuffle_files,
    rows_of,
    stop,
    unreadable,
    write_tables,
)
from tripledger.ingest.folder import FolderIngest, check_incoming_folder, ingest_folder
from tripledger.ingest.retention import compact, expire
from tripledger.operators.validation import Rules
from tripledger.plans import lines
from tripledger.plans.drivers import driver_report
from tripledger.schemas import JOBS_SCHEMA, LEGS_SCHEMA, LOAD_REPORTS_SCHEMA
from tripledger.session import changed_settings
from tripledger.sources import files
from tripledger.sources.scratch import get_scratch_root
from tripledger.sources.tables import Table
from tripledger.sources.warehouse import Warehouse

COUNT_COLUMNS = LOAD_REPORTS_SCHEMA.names[2:]

MIXED_BATCH = [
    line("new", driver_id="b"),
    line("new", driver_id="a"),
    line("new", driver_id="a"),
    line("stored", driver_id="correction"),
    line("job only"),
    line("legs only"),
    line("unloadable", end_coordinate=[None, 1]),
    line("empty", start_state="UNLOADED", leg_1=stop(1, type="UNLOAD")),
    " not JSON ",
    "",
]


class IngestEnvironment:
    """Directories for an ingestion test, with history tables that contain two partially loaded trips."""

    def __init__(self, spark, root: Path):
        self.spark = spark
        self.root = root
        self.incoming = root / "incoming"
        self.incoming.mkdir()
        history_dir = write_tables(
            root / "history",
            jobs=[job("stored"), job("job only")],
            legs=[leg("stored", 1), leg("legs only", 2)],
        )
        self.warehouse = Warehouse(
            spark, str(root / "tables"), str(root / "archive"), history_dir
        )

    def land(self, name: str, *raw_lines: str) -> Path:
        temp_path = self.incoming / ".draft"
        temp_path.write_text("".join(f"{line}\n" for line in raw_lines))
        return temp_path.rename(self.incoming / name)

    def run(self, **options) -> Warehouse:
        options = {"history_dir": self.warehouse.history_dir, **options}
        folders = (
            str(self.incoming),
            self.warehouse.archive_dir,
            self.warehouse.table_dir,
        )
        return ingest_folder(self.spark, *folders, **options)

    def contents(self) -> dict[str, list]:
        columns_by_table = {
            "jobs": ["job_id", "driver_id"],
            "legs": ["leg_id"],
            "good_archive": ["line"],
            "bad_archive": ["line", "error_type", "file_name"],
            "quarantine": ["job_id", "reason"],
            "load_reports": COUNT_COLUMNS,
        }
        return {
            name: rows_of(getattr(self.warehouse, name).read(), *cols)
            for name, cols in columns_by_table.items()
        }


EXPECTED_AFTER_MIXED_BATCH = {
    "jobs": [
        ("empty", "d"),
        ("job only", "d"),
        ("legs only", "d"),
        ("new", "a"),
        ("stored", "d"),
    ],
    "legs": [
        (leg_id,)
        for leg_id in (
            "empty_1",
            "empty_2",
            "job only_1",
            "job only_2",
            "legs only_2",
            "new_1",
            "new_2",
            "stored_1",
        )
    ],
    "good_archive": sorted((line,) for line in MIXED_BATCH[:8]),
    "bad_archive": [("", "syntax", "a.txt"), (" not JSON ", "syntax", "a.txt")],
    "quarantine": [
        ("new", "duplicate"),
        ("new", "duplicate"),
        ("unloadable", "unloadable"),
    ],
    "load_reports": [(10, 2, 1, 2, 2, 3, 6)],
}


@pytest.fixture
def site(spark, tmp_path):
    return IngestEnvironment(spark, tmp_path)


def test_ingest_routes_every_line_and_is_idempotent(site):
    site.land("a.txt", *MIXED_BATCH)
    site.run()
    site.run()
    assert site.contents() == EXPECTED_AFTER_MIXED_BATCH
    assert not list(site.incoming.iterdir())
    (archived_file,) = (site.root / "archive" / "consumed_files").rglob("*.txt")
    assert archived_file.read_text().splitlines() == MIXED_BATCH


@pytest.mark.usefixtures("as_if_long_history")
@pytest.mark.parametrize("store", EXPECTED_AFTER_MIXED_BATCH)
def test_restart_recovers_from_partial_write_to_any_table(site, store, monkeypatch):
    original_append = Table.append

    def write_and_fail(table, df, batch):
        if not table.location.endswith(f"/{store}"):
            return original_append(table, df, batch)
        df.limit(1).write.parquet(f"{table.location}/_draft-of-a-killed-process")
        raise OSError("disk full")

    site.land("a.txt", *MIXED_BATCH)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Table, "append", write_and_fail)
        site.run()
    jobs, legs = (table.read() for table in site.warehouse.trip_tables())
    assert set(rows_of(jobs.join(legs, "job_id", "left_anti"), "job_id")) <= {
        ("job only",)
    }

    site.run()
    assert site.contents() == EXPECTED_AFTER_MIXED_BATCH


def test_restart_after_compaction_and_expiry_does_not_duplicate_archived_lines(
    site, monkeypatch
):
    original_append = Table.append

    def fail_on_jobs(table, df, batch):
        if table.location.endswith("/jobs"):
            raise OSError("disk full")
        original_append(table, df, batch)

    add_file(
        site.root / "archive",
        "good_archive",
        [{"run_date": date(2020, 1, 1), "line": line("old")}],
    )
    site.land("a.txt", *MIXED_BATCH)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr(Table, "append", fail_on_jobs)
        site.run()
    compact(site.warehouse)
    expire(site.warehouse, date(2021, 1, 1))
    site.run()
    # Compaction merged the first attempt's legs into the history, so the restart reports no added legs.
    assert site.contents() == {
        **EXPECTED_AFTER_MIXED_BATCH,
        "load_reports": [(10, 2, 1, 2, 2, 3, 0)],
    }


def test_ingest_recovers_from_lost_shuffle_files(spark, site):
    site.land("a.txt", *MIXED_BATCH)
    with losing_shuffle_files(spark):
        site.run()
    assert site.contents() == EXPECTED_AFTER_MIXED_BATCH


def test_strict_rules_reject_more_lines_and_backfill_legs_only_for_new_jobs(site):
    site.land("a.txt", *MIXED_BATCH)
    site.run(rules=Rules.STRICT)
    contents = site.contents()
    assert [leg_id for (leg_id,) in contents["legs"]] == [
        "legs only_1",
        "legs only_2",
        "new_1",
        "new_2",
        "stored_1",
    ]
    assert (MIXED_BATCH[7], "loading", "a.txt") in contents["bad_archive"]


def test_reads_only_top_level_txt_files_including_names_with_special_characters(site):
    for name in ("b.TXT", "b.txt.tmp", "b.csv", "a b+%20[1].txt"):
        site.land(name, line(name))
    (site.incoming / "nested").mkdir()
    site.land("nested/c.txt", line("nested"))
    (site.incoming / "windows.txt").write_text(
        f"{line('crlf')}\r\n{line('no final break')}", newline=""
    )
    assert rows_of(site.run().good_archive.read(), "file_name", "line") == [
        ("a b+%20[1].txt", line("a b+%20[1].txt")),
        ("windows.txt", line("crlf")),
        ("windows.txt", line("no final break")),
    ]


def test_keeps_first_loaded_version_and_ingests_files_of_any_age(site):
    site.land("b.txt", line("x", driver_id="first"))
    site.run()
    os.utime(site.land("a.txt", line("x", driver_id="again"), line("y")), (1e9, 1e9))
    site.run()
    contents = site.contents()
    assert contents["jobs"][-2:] == [("x", "first"), ("y", "d")]
    assert contents["load_reports"] == [(1, 0, 0, 0, 0, 1, 2), (2, 0, 0, 1, 0, 1, 2)]


def test_files_with_hidden_colon_or_reused_names_are_ingested_once_under_original_name(
    site,
):
    names = ["_b.txt", ".b.txt", "2024-05-01T06:00:00.txt", "trips.txt"]
    for batch_file_names in (names, names[2:], []):
        for name in batch_file_names:
            os.utime(site.land(name, line(name), "{"), (1e9, 1e9))
        warehouse = site.run()
        assert not list(site.incoming.iterdir())
    for archive in (warehouse.good_archive, warehouse.bad_archive):
        assert rows_of(archive.read(), "file_name") == sorted(
            (name,) for name in names + names[2:]
        )


@pytest.mark.usefixtures("as_if_many_batches")
@pytest.mark.parametrize("seconds_apart", [0, -60])
def test_splitting_backlog_into_batches_does_not_change_stored_version(
    site, seconds_apart
):
    for i in (4, 1, 5, 0, 3, 2):
        mtime = 1e9 + i * seconds_apart
        os.utime(
            site.land(f"{i}.txt", line("x", driver_id=str(i)), line(f"y{i}")),
            (mtime, mtime),
        )
    warehouse = site.run(max_files_per_batch=2)
    assert rows_of(warehouse.jobs.read().filter("job_id = 'x'"), "driver_id") == [
        ("0",)
    ]
    assert rows_of(warehouse.load_reports.read(), "num_known", "num_added") == [
        (0, 3),
        (2, 2),
        (2, 2),
    ]


def test_no_file_is_lost_when_name_is_reused_after_failed_move(site, monkeypatch):
    original_move = files.move

    def fail_on_second_file(spark, source, target):
        if source.endswith("b.txt"):
            raise OSError("connection lost")
        original_move(spark, source, target)

    for name in "ab":
        site.land(f"{name}.txt", line(f"x{name}"))
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="connection lost"
    ):
        patch.setattr(files, "move", fail_on_second_file)
        site.run()
    site.land("a.txt", line("xc"))
    assert rows_of(site.run().good_archive.read(), "line", "file_name") == [
        (line("xa"), "a.txt"),
        (line("xb"), "b.txt"),
        (line("xc"), "a.txt"),
    ]


def test_line_with_byte_order_mark_is_rejected_and_empty_file_is_consumed(site):
    raw_lines = ["\ufeff" + line("marked"), line("second")]
    site.land("a.txt", *raw_lines)
    site.land("empty.txt")
    site.run()
    assert site.contents()["bad_archive"] == [(raw_lines[0], "syntax", "a.txt")]
    assert site.contents()["good_archive"] == [(raw_lines[1],)]


def test_batch_does_not_read_existing_trip_files(site):
    site.land("a.txt", line("x"))
    site.run()
    site.land("b.txt", line("x"), line("y"), line("job only"), line("legs only"))
    existing_files = [
        *site.root.glob("history/[jl]*.parquet"),
        *site.root.glob("tables/[jl]??s/*/*.parquet"),
    ]
    with unreadable(existing_files):
        site.run()
    assert site.contents()["load_reports"][-1] == (4, 0, 0, 2, 0, 2, 4)


def test_folder_check_numbers_lines_across_splits_preserves_input_and_overwrites_output(
    spark, site
):
    raw_lines = [
        line(str(line_no)) if line_no % 7 else "{" for line_no in range(1, 200)
    ]
    bulk_file = site.incoming / "bulk.txt"
    output_dir = f"{site.root}/checked"
    bulk_file.write_text("\n".join(raw_lines))
    with changed_settings(spark, {"spark.sql.files.maxPartitionBytes": "10000"}):
        result = check_incoming_folder(spark, str(site.incoming), output_dir)
    assert rows_of(result, "line_no", "is_good") == [
        (line_no, line_no % 7 > 0) for line_no in range(1, 200)
    ]
    assert rows_of(spark.read.text(f"{output_dir}/good_lines")) == sorted(
        (line,) for line in raw_lines if line != "{"
    )
    assert bulk_file.read_text() == "\n".join(raw_lines)

    bulk_file.rename(site.incoming / "bulk.csv")
    assert check_incoming_folder(spark, str(site.incoming), output_dir).isEmpty()
    assert spark.read.text(f"{output_dir}/bad_lines").isEmpty()


def test_quarantines_values_that_cannot_be_stored_losslessly(site):
    overflow_line = line("far").replace("40.01", "-1e999")
    site.land(
        "a.txt",
        overflow_line,
        line("s\ud800"),
        line("s\ud801"),
        line("s?"),
        line("s?\U0001f69a"),
        line("s?\\ud800"),
    )
    warehouse = site.run(history_dir=None)
    assert rows_of(warehouse.jobs.read(), "job_id") == [
        ("s?",),
        ("s?\\ud800",),
        ("s?\U0001f69a",),
    ]
    assert rows_of(warehouse.quarantine.read(), "reason") == [("unloadable",)] * 3


def test_first_run_with_only_bad_lines_creates_empty_tables_and_cleans_up_scratch(
    spark, site
):
    scratch_root = Path(get_scratch_root(spark))
    paths_before = set(scratch_root.iterdir())
    site.land("a.txt", "{")
    warehouse = site.run(history_dir=None)
    for table, schema in zip(
        warehouse.trip_tables(), (JOBS_SCHEMA, LEGS_SCHEMA), strict=True
    ):
        assert table.batches() == ["schema"]
        assert spark.read.parquet(table.location).drop("batch").schema == schema
    assert driver_report(spark, warehouse.table_dir).isEmpty()
    assert set(scratch_root.iterdir()) == paths_before


def test_streaming_ingest_processes_files_as_they_arrive(site):
    query = FolderIngest(
        site.warehouse, str(site.incoming), max_files_per_batch=1
    ).start(every="100 milliseconds")
    try:
        assert [active_query.id for active_query in site.spark.streams.active] == [
            query.id
        ]
        for name in ("x", "y"):
            site.land(f"{name}.txt", line(name))
        while len(site.warehouse.load_reports.batches()) < 2:
            query.awaitTermination(0.2)
    finally:
        query.stop()
    assert site.contents()["jobs"][-2:] == [("x", "d"), ("y", "d")]
