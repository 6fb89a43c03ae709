"""Shared Spark helpers for the operators: table reads, staging, document keys and passthrough columns."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit, transform, xxhash64

from tripledger.session import changed_settings
from tripledger.sources import files, scratch

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Identifies and orders documents even when ids are null or duplicated: by id (nulls last), then by hash.
DOCUMENT_KEY = ["doc_order", "doc_hash"]
DOCUMENT_KEY_SCHEMA = "doc_order long, doc_hash long"

_MAX_DOC_ID = 2**63 - 1
_MIN_BYTES_PER_TASK = 1 << 20
_MAX_BYTES_TO_REPARTITION = 64 << 20


class PassthroughColumns:
    """Renames the input columns by position so that they cannot collide with an operator's working columns."""

    def __init__(self, df: DataFrame):
        self._names = df.columns
        self.columns = [f"carried_{position}" for position in range(len(self._names))]
        self.rows = df.toDF(*self.columns)

    def __getitem__(self, name: str) -> Column:
        """Return the first input column whose lowercased name is ``name``."""
        lower_names = [input_name.lower() for input_name in self._names]
        if name not in lower_names:
            raise ValueError(f"There is no column {name!r} among {self._names}.")
        return col(self.columns[lower_names.index(name)])

    def forget(self, name: str) -> None:
        """Exclude the input columns with this name from ``columns`` and from the output."""
        keep_indices = [
            position
            for position, input_name in enumerate(self._names)
            if input_name.lower() != name
        ]
        self._names, self.columns = [self._names[i] for i in keep_indices], [
            self.columns[i] for i in keep_indices
        ]

    def documents(self) -> DataFrame:
        """Return the input with the ``doc_id``, ``text`` and ``DOCUMENT_KEY`` working columns added."""
        doc_id = self["doc_id"].cast("long")
        text = self["text"].cast("string")
        key_cols = {
            "doc_order": coalesce(doc_id, lit(_MAX_DOC_ID)),
            "doc_hash": xxhash64(doc_id, text),
        }
        return self.rows.withColumns({"doc_id": doc_id, "text": text, **key_cols})

    def restore(self, df: DataFrame, **result_cols: Column) -> DataFrame:
        """Restore the input columns and append ``result_cols``, replacing same-named columns in place."""
        lower_names = [name.lower() for name in self._names]
        restored_cols = [
            (
                result_cols[name].alias(name)
                if name in result_cols
                else col(column).alias(self._names[position])
            )
            for position, (name, column) in enumerate(
                zip(lower_names, self.columns, strict=True)
            )
            if name not in result_cols or lower_names.index(name) == position
        ]
        return df.select(
            *restored_cols,
            *(
                result.alias(name)
                for name, result in result_cols.items()
                if name not in lower_names
            ),
        )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(
        files.escape_glob(files.join(data_dir, f"{name}.parquet"))
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition a small input that has fewer files than cores, to increase parallelism."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = scratch.estimate_size_bytes(df)
    num_partitions = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(num_partitions)
        if size_bytes <= _MAX_BYTES_TO_REPARTITION
        and 0 < len(df.inputFiles()) < num_partitions
        else df
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stage_to_storage(
    df: DataFrame, staging_dir: str | None = None, compression: str = "snappy"
) -> DataFrame:
    """Materialise a DataFrame to shared storage and clean up its shuffle files, which are no longer needed."""
    conf_overrides = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.parquet.compression.codec": compression,
    }
    with changed_settings(df.sparkSession, conf_overrides):
        return scratch.materialize(df, staging_dir)


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Aggregate to one row per key, for joining back to a possibly skewed input.

    Spark only splits a skewed key when the join itself shuffles both sides. Emitting the key as an aggregate
    stops the join from reusing this partitioning. If the result is needed twice, staging it has the same effect.
    """
    return (
        df.groupBy(col(key).alias("group"))
        .agg(F.max(key).alias(key), *aggregates)
        .drop("group")
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, however often ``func`` references it, even inside a higher-order function."""
    return transform(array(value), lambda x: func(x))[0]
