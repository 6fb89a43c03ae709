"""Read incoming trip lines from a directory of text files or a table with one row per line."""

import codecs
import json
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    from_json,
    inline,
    lit,
    monotonically_increasing_id,
    replace,
    shiftrightunsigned,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)

from tripledger.sources import files
from tripledger.sources.scratch import estimate_size_bytes, materialize
from tripledger.sources.warehouse import Warehouse, read_existing, stream_existing

TRIP_FILE_SUFFIX = ".txt"

# Below this many stored bytes per core, a table may have too few row groups to keep every core busy.
_REPARTITION_THRESHOLD_BYTES_PER_CORE = 64 << 20

_FILE_METADATA_SCHEMA = "array<struct<stored_name: string, file_name: string, landed_ms: long, has_mark: boolean>>"


class TripFile(NamedTuple):
    """An input text file. ``name`` is its original name, which may differ from the file name in ``location``."""

    name: str
    landed_ms: int
    location: str


def list_trip_files(spark: SparkSession, directory: str) -> list[TripFile]:
    """List the ``.txt`` files directly in a directory, sorted by name."""
    entries = sorted(files.list_modification_times(spark, directory).items())
    return [
        TripFile(name, mtime_ms, files.join(directory, name))
        for name, mtime_ms in entries
        if name.endswith(TRIP_FILE_SUFFIX)
    ]


def ensure_readable(
    spark: SparkSession, trip_file: TripFile, work_dir: str
) -> TripFile:
    """Return the file unchanged, or a copy in ``work_dir`` if Spark would skip or misinterpret its name."""
    if files.is_readable_by_spark(spark, trip_file.location):
        return trip_file
    readable_copy = trip_file._replace(
        location=files.join(work_dir, uuid.uuid4().hex + TRIP_FILE_SUFFIX)
    )
    files.copy(spark, trip_file.location, readable_copy.location)
    return readable_copy


def read_lines(
    spark: SparkSession,
    trip_files: Sequence[TripFile],
    work_dir: str,
    numbered: bool = False,
) -> DataFrame:
    """Read lines verbatim from Spark-readable files, using the ``incoming_lines`` schema.

    ``numbered`` adds a 1-based ``line_no`` and makes line IDs increase within a file and differ between batches.
    This materializes the lines in ``work_dir``, because the rows in each split of a large file must be counted first.
    """
    # Spark strips a leading byte order mark (BOM). It is part of the first line and makes that line invalid.
    files_with_bom = {
        file.name
        for file in trip_files
        if files.head(spark, file.location, 3) == codecs.BOM_UTF8
    }
    file_metadata = [
        {
            "stored_name": file.location.rpartition("/")[2],
            "file_name": file.name,
            "landed_ms": file.landed_ms,
            "has_mark": file.name in files_with_bom,
        }
        for file in trip_files
    ]
    file_metadata = spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(file_metadata)), _FILE_METADATA_SCHEMA))
    )
    lines_df = _scan(spark, trip_files)
    columns = [
        "line_id",
        "file_name",
        "timestampadd(MILLISECOND, landed_ms, TIMESTAMP_NTZ '1970-01-01') AS landed_at",
    ]
    if not numbered and not files_with_bom:
        return lines_df.join(broadcast(file_metadata), "stored_name").selectExpr(
            *columns, "line"
        )

    lines_df = _with_line_numbers(materialize(lines_df, work_dir)).join(
        broadcast(file_metadata), "stored_name"
    )
    bom_prefix = when(
        col("has_mark") & (col("line_no") == 1), codecs.BOM_UTF8.decode()
    ).otherwise("")
    batch_salt = lit(trip_files[0].location if trip_files else "")
    line_id = shiftrightunsigned(xxhash64("file_name", batch_salt), 2) + col("line_no")
    lines_df = lines_df.withColumns(
        {"line": concat(bom_prefix, "line"), "line_id": line_id}
    )
    return lines_df.selectExpr(*columns, "line", *(["line_no"] if numbered else []))


def get_file_partition_conf(spark: SparkSession) -> dict[str, str]:
    """Return session settings that distribute the input files of ``read_lines`` evenly across tasks."""
    return {
        # Parsing is slow, so file size matters far more than the cost of opening a file. With Spark's
        # default open cost, a bulk upload among many small files would be assigned to a single task.
        "spark.sql.files.openCostInBytes": "128k",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
    }


def read_incoming_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the rows of the ``incoming_lines`` table that come from ``.txt`` files."""
    return repartition_for_parsing(
        read_existing(Warehouse(spark, data_dir).incoming_lines)
    ).filter(_is_trip_file())


def stream_incoming_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the same rows as ``read_incoming_lines``, as a stream."""
    table = Warehouse(spark, data_dir).incoming_lines
    return _repartition_if_small(
        stream_existing(table), estimate_size_bytes(table.read())
    ).filter(_is_trip_file())


def repartition_for_parsing(lines_df: DataFrame) -> DataFrame:
    """Repartition small inputs so that parsing, which costs far more than reading, uses every core."""
    return _repartition_if_small(lines_df, estimate_size_bytes(lines_df))


def _repartition_if_small(lines_df: DataFrame, size_bytes: int) -> DataFrame:
    num_cores = lines_df.sparkSession.sparkContext.defaultParallelism
    if size_bytes >= num_cores * _REPARTITION_THRESHOLD_BYTES_PER_CORE:
        return lines_df
    # Without a partition key, Spark sorts the rows before round-robin repartitioning.
    return (
        lines_df.repartition(num_cores, "line_id")
        if "line_id" in lines_df.columns
        else lines_df.repartition(num_cores)
    )


def _is_trip_file() -> Column:
    return col("file_name").endswith(TRIP_FILE_SUFFIX)


def _scan(spark: SparkSession, trip_files: Sequence[TripFile]) -> DataFrame:
    # Spark reports URI-encoded file names, where "+" is literal; url_decode would turn it into a space.
    encoded_name = replace(col("_metadata.file_name"), lit("+"), lit("%2B"))
    return spark.read.text(
        [files.escape_glob(file.location) for file in trip_files]
    ).select(
        url_decode(encoded_name).alias("stored_name"),
        col("_metadata.file_block_start").alias("piece"),
        monotonically_increasing_id().alias("line_id"),
        col("value").alias("line"),
    )


def _with_line_numbers(lines_df: DataFrame) -> DataFrame:
    """Add ``line_no``. IDs are consecutive within a file split, so one offset per split gives the line numbers."""
    preceding_splits = (
        Window.partitionBy("stored_name")
        .orderBy("piece")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    splits_df = lines_df.groupBy("stored_name", "piece").agg(
        count("*").alias("size"), F.min("line_id").alias("first_id")
    )
    offset = zeroifnull(F.sum("size").over(preceding_splits)) + 1 - col("first_id")
    offsets_df = broadcast(
        splits_df.select("stored_name", "piece", offset.alias("shift"))
    )
    return lines_df.join(offsets_df, ["stored_name", "piece"]).withColumn(
        "line_no", col("line_id") + col("shift")
    )
