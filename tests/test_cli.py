"""End-to-end CLI tests, from ingesting files to saving a report."""

from datetime import date

import pytest

from tests.support import line, rows_of
from tripledger import cli


def test_ingest_then_report(spark, tmp_path, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text(
        f"{line('a', driver_id='ann')}\n{line('b', start_time='2024-04-29')}\n"
    )
    table_dir = f"{tmp_path}/tables"
    dir_args = [
        f"--incoming-dir={tmp_path}/in",
        f"--archive-dir={table_dir}",
        f"--table-dir={table_dir}",
    ]

    cli.main(["ingest_folder", *dir_args, "--rules=strict"])
    cli.main(
        [
            "jobs_per_day",
            f"--data-dir={table_dir}",
            "--days=1",
            "--today=2024-04-30",
            f"--save-to={tmp_path}/out",
        ]
    )
    cli.main(["work_time_best10", f"--data-dir={table_dir}"])

    assert rows_of(spark.read.parquet(f"{tmp_path}/out")) == [(date(2024, 4, 29), 1)]
    assert "ann" in capsys.readouterr().out

    query = "SELECT (SELECT count(*) FROM segments), error_type FROM bad_archive"
    cli.main(
        [
            "run_sql",
            f"--data-dir={table_dir}",
            f"--query={query}",
            f"--save-to={tmp_path}/answer",
        ]
    )
    assert rows_of(spark.read.parquet(f"{tmp_path}/answer")) == [(3, "schema")]


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    assert set(cli.get_commands()) <= set(capsys.readouterr().out.split())
