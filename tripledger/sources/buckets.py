"""Tables bucketed by ``job_id``, so that joins and windows on that key avoid a shuffle.

Spark only supports bucketing through catalog tables. To avoid needing a catalog for each data directory,
the bucket count is stored in a sidecar file and the table is registered only while the query is planned.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tripledger.sources import files

_BUCKET_METADATA_SUFFIX = ".buckets"


def write_bucketed_by_job(df: DataFrame, location: str, num_buckets: int) -> None:
    """Write to a new location with one file per bucket, sorted by ``job_id`` and, if present, ``leg``."""
    spark = df.sparkSession
    sort_columns = [column for column in ("job_id", "leg") if column in df.columns]
    with files.publishing(
        spark, *location.rsplit("/", 1)
    ) as staging_dir, _temporary_external_table(spark) as table_name:
        writer = df.repartition(num_buckets, "job_id").write.bucketBy(
            num_buckets, "job_id"
        )
        writer.sortBy(sort_columns).saveAsTable(
            table_name, format="parquet", path=files.qualify_path(spark, staging_dir)
        )
    files.write_text_file(spark, location + _BUCKET_METADATA_SUFFIX, str(num_buckets))


def read_bucket_count(spark: SparkSession, location: str) -> int | None:
    """Return the bucket count, or None if the location was not written by ``write_bucketed_by_job``."""
    metadata = files.read_text_file_if_exists(spark, location + _BUCKET_METADATA_SUFFIX)
    return int(metadata) if metadata else None


def read_parquet(spark: SparkSession, location: str, schema: StructType) -> DataFrame:
    """Read a Parquet file or directory, as a bucketed table if ``write_bucketed_by_job`` wrote it."""
    num_buckets = read_bucket_count(spark, location)
    if not num_buckets:
        return spark.read.schema(schema).parquet(files.escape_glob(location))
    with _temporary_external_table(spark) as table_name:
        storage_clause = f"USING parquet CLUSTERED BY (job_id) INTO {num_buckets} BUCKETS LOCATION :location"
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}) {storage_clause}",
            {"location": files.qualify_path(spark, location)},
        )
        return spark.table(table_name)


def union_preserving_buckets(
    base_df: DataFrame, appended_dfs: Sequence[DataFrame], num_buckets: int | None
) -> DataFrame:
    """Union a table with appended rows, repartitioning them to match its buckets so the table is not shuffled."""
    if not appended_dfs:
        return base_df
    appended_df = reduce(DataFrame.union, appended_dfs)
    if not num_buckets:
        return base_df.union(appended_df)
    # A union preserves its inputs' partitioning, but under a join only if the first input's key is non-nullable.
    return (
        appended_df.fillna("", ["job_id"])
        .repartition(num_buckets, "job_id")
        .union(base_df)
    )


@contextmanager
def _temporary_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop the table on exit, leaving its files in place."""
    table_name = f"tripledger_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
