"""Store intermediate results in the cluster's shared scratch directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tripledger.sources import files

_PREFIX = "tripledger-"


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    spark_context = spark.sparkContext
    scratch_root = (
        spark.conf.get("spark.checkpoint.dir", None) or spark_context.getCheckpointDir()
    )
    if not scratch_root:
        if spark_context.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        scratch_root = tempfile.mkdtemp(prefix=_PREFIX)
    if spark_context.getCheckpointDir() is None:
        spark_context.setCheckpointDir(scratch_root)
    return scratch_root


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the scratch root."""
    return files.join(get_scratch_root(spark), _PREFIX + uuid.uuid4().hex)


def temp_dir(spark: SparkSession) -> AbstractContextManager[str]:
    """Provide a scratch directory that is deleted on exit, so long-running jobs do not accumulate per-batch files."""
    return files.temporary_folder(spark, get_scratch_root(spark), _PREFIX)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. Best for narrow rows that are read back in full."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, work_dir: str | None = None) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, enabling column pruning and size statistics."""
    spark = rows.sparkSession
    location = (
        files.join(work_dir, uuid.uuid4().hex) if work_dir else new_scratch_path(spark)
    )
    # Dictionary encoding takes a third of the write time, which is not worth it for a table read only a few times.
    rows.write.option("parquet.enable.dictionary", "false").parquet(location)
    return spark.read.schema(rows.schema).parquet(files.escape_glob(location))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files on exit. Results needed afterwards must be materialized separately."""
    with temp_dir(rows.sparkSession) as work_dir:
        yield materialize(rows, work_dir)


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, based on the files Spark has listed. Does not trigger a job."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
