"""Partitioned and bucketed output layouts that let readers scan only the data they need."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, to_date, when

from tripledger.sources import files
from tripledger.sources.buckets import read_bucket_count, write_bucketed_by_job

# The partition column of date-partitioned tables, and the column it is derived from in each table.
DAY_COLUMN = "sdate"
DAY_SOURCE_COLUMNS = {
    "jobs": "start_time",
    "legs": "arrive_time",
    "good_archive": "run_date",
    "bad_archive": "run_date",
}


def write_by_verdict(validated_df: DataFrame, location: str) -> DataFrame:
    """Write validated lines to ``verdict=good`` and ``verdict=bad`` in one pass, and read them back.

    Both partitions from the previous batch are overwritten, even if this batch has lines for only one.
    """
    labelled_df = validated_df.withColumn(
        "verdict", when(col("is_good"), "good").otherwise("bad")
    )
    with files.replacing(
        validated_df.sparkSession, *location.rsplit("/", 1)
    ) as staging_dir:
        labelled_df.write.partitionBy("verdict").parquet(staging_dir)
    return _read_back(labelled_df, location)


def write_by_day(df: DataFrame, time_column: str, location: str) -> DataFrame:
    """Write ``df`` partitioned by date, overwriting only the dates it contains, and read the table back.

    Rebalancing writes a small partition as one file and splits a large one across as many tasks as needed.
    """
    spark = df.sparkSession
    dated_df = df.withColumn(DAY_COLUMN, to_date(time_column)).hint(
        "rebalance", DAY_COLUMN
    )
    with files.temporary_folder(spark, location, files.DRAFT_PREFIX) as staging_dir:
        dated_df.write.partitionBy(DAY_COLUMN).parquet(staging_dir)
        for partition in files.matches(spark, staging_dir, f"{DAY_COLUMN}=*"):
            files.replace(
                spark,
                files.join(staging_dir, partition),
                files.join(location, partition),
            )
    return _read_back(dated_df, location)


def write_with_matching_layout(
    reference_location: str | None, df: DataFrame, time_column: str, location: str
) -> None:
    """Write a trip table bucketed by job or partitioned by date, matching the table at ``reference_location``.

    Falls back to range partitioning by time.
    """
    spark = df.sparkSession
    if reference_location and (
        num_buckets := read_bucket_count(spark, reference_location)
    ):
        write_bucketed_by_job(df, location, num_buckets)
    elif reference_location and files.matches(
        spark, reference_location, f"{DAY_COLUMN}=*"
    ):
        write_by_day(df, time_column, location)
    else:
        df.repartitionByRange(time_column, "job_id").sortWithinPartitions(
            time_column
        ).write.parquet(location)


def _read_back(df: DataFrame, location: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(files.escape_glob(location))
