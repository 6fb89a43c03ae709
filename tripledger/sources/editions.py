"""Versioned snapshot directories, each of which atomically replaces a set of tables in a data directory."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from tripledger.sources import files

_METADATA_FILE = "_edition.json"

# An incomplete batch blocks file ingestion, so it is always among the most recent batches.
_MAX_BATCH_HISTORY = 10_000


class Snapshot:
    """The latest ``<prefix>-<number>`` snapshot in a data directory; number 0 is the data directory itself.

    ``merged_batches`` lists the batches merged into this or recent snapshots, so a restart does not reapply them.
    ``cold_lots`` lists the cold storage directories holding the rows excluded from this and earlier snapshots.
    """

    def __init__(self, spark: SparkSession, data_dir: str, prefix: str):
        self._spark = spark
        self._prefix = prefix
        self.data_dir = data_dir
        snapshot_names = files.matches(spark, data_dir, f"{prefix}-*")
        self.number = max(
            (int(name.rpartition("-")[2]) for name in snapshot_names), default=0
        )
        self.folder = (
            files.join(data_dir, self._name(self.number)) if self.number else data_dir
        )
        metadata = self.number and files.read_text_file_if_exists(
            spark, files.join(self.folder, _METADATA_FILE)
        )
        self.merged_batches, self.cold_lots = (
            json.loads(metadata) if metadata else ([], [])
        )

    @contextmanager
    def publishing_next(
        self, merged_batches: Sequence[str] = (), cold_lot: str | None = None
    ) -> Iterator[str]:
        """Yield a staging directory to publish as the next snapshot. Older snapshots are kept for running reports."""
        merged_batches = [*self.merged_batches[-_MAX_BATCH_HISTORY:], *merged_batches]
        cold_lots = [*self.cold_lots, cold_lot] if cold_lot else self.cold_lots
        with files.publishing(
            self._spark, self.data_dir, self._name(self.number + 1)
        ) as staging_dir:
            files.write_text_file(
                self._spark,
                files.join(staging_dir, _METADATA_FILE),
                json.dumps([merged_batches, cold_lots]),
            )
            yield staging_dir

    def _name(self, number: int) -> str:
        return f"{self._prefix}-{number:06d}"
