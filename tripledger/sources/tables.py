"""Parquet tables with idempotent writes that are safe to retry after a failure."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct
from pyspark.sql.types import StringType, StructField, StructType

from tripledger.sources import files
from tripledger.sources.buckets import (
    read_bucket_count,
    union_preserving_buckets,
    read_parquet,
)

BATCH_COLUMN = "batch"
EMPTY_BATCH = "schema"
PARQUET_SUFFIX = ".parquet"

# By default, Spark's file streams ignore files more than a week older than the newest one.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Table:
    """An append-only Parquet table partitioned by batch name.

    Appends are atomic and idempotent per batch. ``history`` lists read-only Parquet files or directories
    containing earlier rows, including those from ``merged_batches``.
    Missing locations are treated as empty.
    """

    spark: SparkSession
    location: str
    schema: StructType
    history: tuple[str, ...] = ()
    merged_batches: frozenset[str] = frozenset()

    def locations(self) -> list[str]:
        """Return the table's locations that exist."""
        return [
            location
            for location in (*self.history, self.location)
            if files.exists(self.spark, location)
        ]

    def batches(self) -> list[str]:
        """Return the sorted batch names."""
        return [
            name.partition("=")[2]
            for name in files.matches(self.spark, self.location, f"{BATCH_COLUMN}=*")
        ]

    def has_batch(self, batch_name: str) -> bool:
        """Return whether a batch has been appended."""
        return batch_name in self.merged_batches or files.exists(
            self.spark, self._folder(batch_name)
        )

    def read(
        self,
        without: str | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the table, optionally excluding the batch named by ``without``.

        ``narrow`` filters each scan and can reference its partition columns.
        """
        scans = [
            df.selectExpr(*self.schema.names) for df in self._parts(without, narrow)
        ]
        if len(scans) < 2:
            return self.union(scans)
        first_location = next(iter(self.locations()), self.location)
        return union_preserving_buckets(
            scans[0], scans[1:], read_bucket_count(self.spark, first_location)
        )

    def stream(self) -> DataFrame:
        """Read the table as a stream. The streaming sources are the same regardless of which locations exist."""
        base_paths = dict.fromkeys(
            location.removesuffix(PARQUET_SUFFIX)
            for location in (*self.history, self.location)
        )
        patterns = (
            files.escape_glob(path) + "{," + PARQUET_SUFFIX + "}" for path in base_paths
        )
        return self.union(
            [stream_parquet(self.spark, pattern, self.schema) for pattern in patterns]
        )

    def read_history(self) -> DataFrame:
        """Read the rows that predate the first batch."""
        return self.union(
            [
                self._scan(location)
                for location in self.locations()
                if location != self.location
            ]
        )

    def read_appended(self) -> DataFrame:
        """Read all appended batches."""
        return self.read_batches(self.batches())

    def read_batch(self, batch_name: str) -> DataFrame:
        """Read one batch. The result is empty if the batch was never appended or has since been merged."""
        return self.read_batches(
            [batch_name] if files.exists(self.spark, self._folder(batch_name)) else []
        )

    def read_batches(self, batch_names: Sequence[str]) -> DataFrame:
        """Read the given batches."""
        batch_dirs = [files.escape_glob(self._folder(name)) for name in batch_names]
        reader = self.spark.read.schema(self.schema).option("basePath", self.location)
        return self.union([reader.parquet(*batch_dirs)] if batch_dirs else [])

    def union(self, scans: Sequence[DataFrame]) -> DataFrame:
        """Union zero or more scans, selecting the table's columns from each."""
        if not scans:
            null_exprs = (
                f"CAST(NULL AS {field.dataType.simpleString()}) AS {field.name}"
                for field in self.schema
            )
            return self.spark.sql(f"SELECT {', '.join(null_exprs)} LIMIT 0")
        return reduce(
            DataFrame.union, (df.selectExpr(*self.schema.names) for df in scans)
        )

    def append(self, df: DataFrame, batch_name: str) -> None:
        """Append ``df`` as a batch, unless one with the same name already exists."""
        if self.has_batch(batch_name):
            return
        with files.publishing(
            self.spark, self.location, f"{BATCH_COLUMN}={batch_name}"
        ) as staging_dir:
            df.to(
                StructType(
                    [field for field in self.schema if field.name != BATCH_COLUMN]
                )
            ).write.parquet(staging_dir)

    def create(self) -> None:
        """Create an empty table with the declared schema if the table does not exist."""
        if not self.locations():
            self.append(self.union([]), EMPTY_BATCH)

    def _parts(
        self, without: str | None, narrow: Callable[[DataFrame], DataFrame]
    ) -> list[DataFrame]:
        if without and files.exists(self.spark, self._folder(without)):
            other_batches_df = self.read_batches(
                [name for name in self.batches() if name != without]
            )
            return [
                *map(narrow, map(self._scan, self.locations()[:-1])),
                narrow(other_batches_df),
            ]
        return [narrow(self._scan(location)) for location in self.locations()]

    def _scan(self, location: str) -> DataFrame:
        return read_parquet(self.spark, location, self.schema)

    def _folder(self, batch_name: str) -> str:
        return files.join(self.location, f"{BATCH_COLUMN}={batch_name}")


def stream_parquet(spark: SparkSession, pattern: str, schema: StructType) -> DataFrame:
    """Stream Parquet files recursively from the paths matching a glob pattern."""
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE)
        .parquet(pattern)
    )


def compute_file_fingerprint(spark: SparkSession, locations: Sequence[str]) -> str:
    """Hash the path, size and modification time of every data file in ``locations`` without opening any."""
    existing_paths = [
        files.escape_glob(location)
        for location in locations
        if files.exists(spark, location)
    ]
    if not existing_paths:
        return "empty"
    files_df = spark.read.load(
        existing_paths, format="binaryFile", recursiveFileLookup=True
    )
    files_df = files_df.coalesce(spark.sparkContext.defaultParallelism)
    return files_df.selectExpr(
        "hex(zeroifnull(bit_xor(xxhash64(path, length, modificationTime))))"
    ).first()[0]


class KeyedTable:
    """A merge-on-read table with one row per key, where upserts write only the changed rows.

    Each update has a version number, and reads return the highest version of each key. A full snapshot is
    written every ``snapshot_every`` updates, which bounds the number of updates a reader must merge.
    Keys must not be null.
    """

    _SNAPSHOT = "-snapshot"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        key: Sequence[str],
        snapshot_every: int = 30,
    ):
        fields = [StructField(field.name, field.dataType) for field in schema]
        self.location = location
        self._log = Table(
            spark,
            location,
            StructType([*fields, StructField(BATCH_COLUMN, StringType())]),
        )
        self._columns = schema.names
        self._key = list(key)
        self._snapshot_every = snapshot_every

    def version(self) -> int | None:
        """Return the latest version, or None if nothing has been written."""
        batch_names = self._log.batches()
        return (
            int(batch_names[-1].removesuffix(self._SNAPSHOT)) if batch_names else None
        )

    def has_version(self, version: int) -> bool:
        """Return whether this version or a later one has been committed."""
        latest_version = self.version()
        return latest_version is not None and latest_version >= version

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        batch_names = self._since_snapshot()
        snapshot_df = self._log.read_batches(batch_names[:1]).drop(BATCH_COLUMN)
        if len(batch_names) <= 1:
            return snapshot_df
        value_struct = struct(
            *(name for name in self._columns if name not in self._key)
        )
        latest_df = (
            self._log.read_batches(batch_names[1:])
            .groupBy(*self._key)
            .agg(max_by(value_struct, BATCH_COLUMN).alias("row"))
        )
        updates_df = latest_df.select(*self._key, "row.*")
        return (
            snapshot_df.join(updates_df, self._key, "left_anti")
            .unionByName(updates_df)
            .select(*self._columns)
        )

    def update(self, updates_df: DataFrame, version: int) -> None:
        """Upsert rows by key. An already committed version is ignored."""
        if not self.has_version(version):
            self._log.append(updates_df, f"{version:012d}")
        if len(self._since_snapshot()) > self._snapshot_every:
            self._log.append(self.read(), f"{self.version():012d}{self._SNAPSHOT}")

    def merge(
        self, increments_df: DataFrame, version: int, agg_exprs: Sequence[Column]
    ) -> None:
        """Aggregate ``increments_df``, which is read twice, with the matching stored rows and upsert the result."""
        matched_df = self.read().join(
            increments_df.select(*self._key), self._key, "left_semi"
        )
        self.update(
            matched_df.unionByName(increments_df).groupBy(*self._key).agg(*agg_exprs),
            version,
        )

    def replace(self, df: DataFrame, version: int) -> None:
        """Overwrite the table with ``df``. An already committed version is ignored."""
        if not self.has_version(version):
            self._log.append(df, f"{version:012d}{self._SNAPSHOT}")

    def _since_snapshot(self) -> list[str]:
        batch_names = self._log.batches()
        snapshot_indices = [
            index
            for index, name in enumerate(batch_names)
            if name.endswith(self._SNAPSHOT)
        ]
        return batch_names[max(snapshot_indices, default=0) :]
