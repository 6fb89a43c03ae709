"""Persistent state for every ``job_id`` a long-running job has seen, stored for per-batch lookups."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripledger.sources import buckets, files
from tripledger.sources.scratch import estimate_size_bytes
from tripledger.sources.tables import Table

SNAPSHOT_EVERY = 30

_SNAPSHOT_PREFIX = "snapshot-"
_BYTES_PER_BUCKET = 64 << 20


class JobLog:
    """An append-only log of rows with a ``job_id``, written in labelled parts.

    Every ``SNAPSHOT_EVERY`` parts, all rows are compacted with ``condense`` into a snapshot, which is bucketed by job
    if large enough. This bounds the number of directories a reader opens, and joins shuffle only the newest rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        condense: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._spark = spark
        self._location = location
        self._schema = schema
        self._condense = condense
        self._parts = Table(spark, files.join(location, "parts"), schema)

    def exists(self) -> bool:
        """Return whether any snapshot or part has been written."""
        return bool(self._snapshots() or self.labels())

    def labels(self) -> list[str]:
        """Return the part labels, oldest first."""
        return [name.partition("-")[2] for name in self._parts.batches()]

    def start_from(self, df: DataFrame) -> None:
        """Write the initial snapshot, which precedes the first part."""
        self._write_snapshot(df, 0)

    def append(self, df: DataFrame, label: str) -> None:
        """Append a part, unless one with the same label already exists."""
        labels = self.labels()
        if label in labels:
            return
        if len(labels) - max(self._snapshots(), default=0) >= SNAPSHOT_EVERY:
            self._write_snapshot(self.read(), len(labels))
        self._parts.append(df, f"{len(labels):09d}-{label}")

    def read(self, num_parts: int | None = None) -> DataFrame:
        """Read the whole log, or its state as of the first ``num_parts`` parts."""
        part_names = self._parts.batches()[:num_parts]
        num_compacted = max(
            (count for count in self._snapshots() if count <= len(part_names)),
            default=None,
        )
        if num_compacted is None:
            return self._parts.read_batches(part_names)
        location = self._snapshot(num_compacted)
        appended_dfs = (
            [self._parts.read_batches(part_names[num_compacted:])]
            if part_names[num_compacted:]
            else []
        )
        snapshot_df = buckets.read_parquet(self._spark, location, self._schema)
        return buckets.union_preserving_buckets(
            snapshot_df, appended_dfs, buckets.read_bucket_count(self._spark, location)
        )

    def read_parts(self, start: int, stop: int) -> DataFrame:
        """Read the parts in ``[start, stop)`` as they were appended, without compaction."""
        return self._parts.read_batches(self._parts.batches()[start:stop])

    def _write_snapshot(self, df: DataFrame, num_parts: int) -> None:
        df = self._condense(df).select(self._schema.names)
        location = self._snapshot(num_parts)
        if num_buckets := estimate_size_bytes(df) // _BYTES_PER_BUCKET:
            max_buckets = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
            buckets.write_bucketed_by_job(
                df, location, min(num_buckets + 1, max_buckets)
            )
        else:
            with files.publishing(self._spark, *location.rsplit("/", 1)) as staging_dir:
                df.write.parquet(staging_dir)

    def _snapshots(self) -> list[int]:
        snapshot_names = files.matches(
            self._spark, self._location, f"{_SNAPSHOT_PREFIX}*[0-9]"
        )
        return [int(name.removeprefix(_SNAPSHOT_PREFIX)) for name in snapshot_names]

    def _snapshot(self, num_parts: int) -> str:
        return files.join(self._location, f"{_SNAPSHOT_PREFIX}{num_parts:09d}")
