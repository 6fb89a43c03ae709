"""Ingest an incoming folder once or on a schedule, or validate it without loading."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import zeroifnull
from pyspark.sql.streaming import StreamingQuery

from tripledger.concurrency import run_concurrently
from tripledger.ingest.batch import ingest_lines
from tripledger.ingest.database import load_database
from tripledger.operators.diagnosis import find_format_violations
from tripledger.operators.validation import Rules, validate_lines
from tripledger.session import changed_settings
from tripledger.sources import files
from tripledger.sources.claims import consume_files
from tripledger.sources.database import Database
from tripledger.sources.incoming import (
    TripFile,
    get_file_partition_conf,
    list_trip_files,
    ensure_readable,
    read_lines,
)
from tripledger.sources.scratch import temp_dir
from tripledger.sources.tables import PARQUET_SUFFIX
from tripledger.sources.warehouse import Warehouse
from tripledger.streaming.queries import start_periodic_query

EVERY_MINUTE = "1 minute"
CONSUMED_FOLDER = "consumed_files"


@dataclass(frozen=True)
class FolderIngest:
    """The ``ingest_folder`` job for a given warehouse, which can be run once or started in the background."""

    warehouse: Warehouse
    incoming_dir: str
    rules: Rules = Rules.STANDARD
    lines_dir: str | None = None
    consumed_dir: str | None = None
    max_files_per_batch: int | None = None

    def run(self) -> None:
        """Create the tables if needed, resume any interrupted batch, and ingest the pending files."""
        warehouse = self.warehouse
        warehouse.remember_history()
        for table in warehouse.trip_tables():
            table.create()
        consumed_dir = self.consumed_dir or files.join(
            warehouse.archive_dir or warehouse.table_dir, CONSUMED_FOLDER
        )
        consume_files(
            warehouse.spark,
            self.incoming_dir,
            consumed_dir,
            self._load,
            self.max_files_per_batch,
        )

    def start(self, every: str = EVERY_MINUTE) -> StreamingQuery:
        """Run immediately and then at every interval, until the returned query is stopped."""
        return start_periodic_query(self.warehouse.spark, self.run, every)

    def _load(self, trip_files: Sequence[TripFile], batch: str) -> None:
        spark = self.warehouse.spark
        with changed_settings(spark, get_file_partition_conf(spark)), temp_dir(
            spark
        ) as work_dir:
            lines = read_lines(
                spark, trip_files, work_dir, numbered=bool(self.lines_dir)
            )
            if self.lines_dir:
                Warehouse(spark, self.lines_dir).incoming_lines.append(lines, batch)
            ingest_lines(
                lines.select("line_id", "file_name", "line"),
                self.warehouse,
                batch,
                self.rules,
            )


def ingest_folder(
    spark: SparkSession,
    incoming_dir: str,
    archive_dir: str,
    table_dir: str,
    *,
    rules: Rules = Rules.STANDARD,
    every: str | None = None,
    history_dir: str | None = None,
    lines_dir: str | None = None,
    consumed_dir: str | None = None,
    max_files_per_batch: int | None = None,
) -> Warehouse:
    """Validate, archive and load the ``.txt`` files in a folder, and move them out of it.

    Returns once the files are processed. With ``every`` (such as ``EVERY_MINUTE``), polls the folder until
    stopped. Files are moved to ``consumed_dir`` (by default next to the archives), which must be on the same file
    system as the files. ``history_dir`` points to existing tables to use as a read-only base. With ``lines_dir``,
    lines are also appended to ``incoming_lines`` in that data folder, for the line reports and live monitors.
    """
    warehouse = Warehouse(spark, table_dir, archive_dir, history_dir)
    _run(
        spark,
        FolderIngest(
            warehouse, incoming_dir, rules, lines_dir, consumed_dir, max_files_per_batch
        ).run,
        every,
    )
    return warehouse


def ingest_folder_into_database(
    spark: SparkSession,
    incoming_dir: str,
    archive_dir: str,
    *,
    every: str | None = None,
    consumed_dir: str | None = None,
    max_files_per_batch: int | None = None,
    database: Database | None = None,
) -> None:
    """Ingest a folder like ``ingest_folder`` with the standard rules, but load into a relational database.

    The database defaults to the one configured in the environment. The quarantine is stored next to the archives.
    """
    database, archives = database or Database.from_environment(spark), Warehouse(
        spark, archive_dir
    )
    database.create_tables()

    def load_batch(trip_files: Sequence[TripFile], batch: str) -> None:
        with changed_settings(spark, get_file_partition_conf(spark)), temp_dir(
            spark
        ) as work_dir:
            load_database(
                read_lines(spark, trip_files, work_dir),
                database,
                archives,
                batch,
                archive=True,
            )

    consumed_dir = consumed_dir or files.join(archive_dir, CONSUMED_FOLDER)
    _run(
        spark,
        lambda: consume_files(
            spark, incoming_dir, consumed_dir, load_batch, max_files_per_batch
        ),
        every,
    )


def check_incoming_folder(
    spark: SparkSession, incoming_dir: str, output_dir: str
) -> DataFrame:
    """Validate the ``.txt`` files in a folder without loading or modifying them.

    Writes the text outputs ``good_lines`` and ``bad_lines`` and the table ``incoming_lines`` to ``output_dir``,
    so it can serve as a data folder for the line reports and live monitors. Previous outputs are moved aside.
    Returns one row per file and line number.
    """
    table_name = f"incoming_lines{PARQUET_SUFFIX}"
    with changed_settings(spark, get_file_partition_conf(spark)), temp_dir(
        spark
    ) as work_dir:
        trip_files = [
            ensure_readable(spark, file, work_dir)
            for file in list_trip_files(spark, incoming_dir)
        ]
        validated = validate_lines(
            read_lines(spark, trip_files, work_dir, numbered=True)
        )
        with files.replacing(spark, output_dir, table_name) as staging_path:
            validated.write.parquet(staging_path)
    validated = spark.read.schema(validated.schema).parquet(
        files.escape_glob(files.join(output_dir, table_name))
    )

    def write_text(name: str, condition: str) -> None:
        with files.replacing(spark, output_dir, name) as staging_path:
            validated.filter(condition).select("line").write.text(staging_path)

    run_concurrently(
        spark,
        lambda: write_text("good_lines", "is_good"),
        lambda: write_text("bad_lines", "NOT is_good"),
    )
    violation_counts = (
        find_format_violations(validated.select("line_id", "line"))
        .groupBy("line_id")
        .count()
    )
    return validated.join(violation_counts, "line_id", "left").select(
        "file_name",
        "line_no",
        "error_type",
        "is_good",
        zeroifnull("count").alias("num_violations"),
    )


def _run(spark: SparkSession, once: Callable[[], None], every: str | None) -> None:
    if every:
        start_periodic_query(spark, once, every).awaitTermination()
    else:
        once()
