"""Trip tables that merge corrections on read, so individual trips can be replaced without a full rewrite."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from hashlib import sha256

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import IntegerType, StructField, StructType

from tripledger.sources import files
from tripledger.sources.tables import PARQUET_SUFFIX, Table, stream_parquet

REVISION = "revision"


@dataclass(frozen=True)
class TripTable(Table):
    """The ``jobs`` or ``legs`` table, with each trip read at its highest revision.

    Each directory in ``corrections`` holds complete trips for both tables, along with its revision number.
    A corrected trip already has a job and legs, so later loads never add rows to it.
    """

    corrections: tuple[str, ...] = ()

    def generation(self) -> str:
        """Return an identifier that is stable as long as the table is only appended to."""
        qualified_paths = (
            files.qualify_path(self.spark, location)
            for location in (*self.history, *self.corrections)
        )
        return (
            "generation-" + sha256(" ".join(qualified_paths).encode()).hexdigest()[:16]
        )

    def read_history(self) -> DataFrame:
        """Read the uncorrected rows that predate the first batch, plus the corrected rows."""
        return self.union(
            [self._uncorrected(super().read_history()), *self._corrected()]
        )

    def read_appended(self) -> DataFrame:
        """Read all batches, excluding rows superseded by a correction."""
        return self._uncorrected(super().read_appended())

    def stream(self) -> DataFrame:
        """Read the table as a stream, applying existing corrections but not any made later."""
        uncorrected_df = self._uncorrected(super().stream())
        if not self.corrections:
            return uncorrected_df
        parent_dirs = dict.fromkeys(
            files.escape_glob(directory.rpartition("/")[0])
            for directory in self.corrections
        )
        patterns = (
            files.join(parent, f"{REVISION}-*", self._file_name())
            for parent in parent_dirs
        )
        revisions_df = reduce(
            DataFrame.union,
            (stream_parquet(self.spark, glob, self._revised()) for glob in patterns),
        )
        return self.union(
            [
                uncorrected_df,
                revisions_df.join(
                    *self._corrected(), ["job_id", REVISION], "left_semi"
                ),
            ]
        )

    def _parts(
        self, without: str | None, narrow: Callable[[DataFrame], DataFrame]
    ) -> list[DataFrame]:
        return [
            *map(self._uncorrected, super()._parts(without, narrow)),
            *map(narrow, self._corrected()),
        ]

    def _uncorrected(self, df: DataFrame) -> DataFrame:
        if not self.corrections:
            return df
        corrected_ids_df = self._revisions(f"jobs{PARQUET_SUFFIX}").select("job_id")
        return df.join(corrected_ids_df, "job_id", "left_anti").select(df.columns)

    def _corrected(self) -> list[DataFrame]:
        if not self.corrections:
            return []
        revisions_df = self._revisions(self._file_name())
        if len(self.corrections) == 1:
            return [revisions_df]
        is_latest = col(REVISION) == F.max(REVISION).over(Window.partitionBy("job_id"))
        return [revisions_df.withColumn("is_latest", is_latest).filter("is_latest")]

    def _revisions(self, file_name: str) -> DataFrame:
        locations = (
            files.escape_glob(files.join(directory, file_name))
            for directory in self.corrections
        )
        return self.spark.read.schema(self._revised()).parquet(*locations)

    def _revised(self) -> StructType:
        return StructType([*self.schema, StructField(REVISION, IntegerType())])

    def _file_name(self) -> str:
        return self.location.rpartition("/")[2] + PARQUET_SUFFIX
