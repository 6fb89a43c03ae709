"""Tests that exported lines parse back to exactly the stored rows."""

from tests.support import job, leg, rows_of, write_tables
from tripledger.ingest.folder import ingest_folder
from tripledger.operators.trips import to_job_rows, to_leg_rows
from tripledger.operators.validation import TRIP_COLUMNS, validate_lines
from tripledger.plans.trips import export_trip_lines
from tripledger.sources.warehouse import read_trips


def test_trips_with_legs_round_trip_even_if_invalid(spark, any_dir):
    jobs, legs = read_trips(spark, any_dir)
    parsed = validate_lines(
        export_trip_lines(spark, any_dir).select("line"), values=TRIP_COLUMNS
    )
    assert rows_of(to_job_rows(parsed)) == rows_of(
        jobs.join(legs, "job_id", "left_semi")
    )
    assert rows_of(to_leg_rows(parsed)) == rows_of(
        legs.join(jobs, "job_id", "left_semi"), *legs.columns
    )


def test_ingest_rebuilds_tables_from_export(spark, tmp_path):
    job_id = '}"\\\n,{'
    jobs = [job(job_id, "{🚚}", start=0.001, end_xcoord=1e-7), job("plain")]
    legs = [
        leg(job_id, 1, position=(0.1 + 0.2, -1e22)),
        leg("plain", 1),
        leg("plain", 2, 80, 90),
    ]
    data_dir = write_tables(tmp_path / "data", jobs=jobs, legs=legs)

    export_trip_lines(spark, data_dir).select("line").write.text(f"{tmp_path}/export")
    ingest_folder(spark, f"{tmp_path}/export", f"{tmp_path}/copy", f"{tmp_path}/copy")

    assert list(map(rows_of, read_trips(spark, f"{tmp_path}/copy"))) == list(
        map(rows_of, read_trips(spark, data_dir))
    )
