"""Ad hoc Spark SQL queries over the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tripledger.operators.segments import build_classic_segments, build_segments
from tripledger.sources.warehouse import Warehouse, read_trips


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register a data directory's tables, ``segments`` and ``classic_segments`` as temporary views of the same names.

    The views are a snapshot of the currently stored batches. Register them again to pick up later batches.
    """
    warehouse = Warehouse(spark, data_dir)
    jobs, legs = read_trips(spark, data_dir)
    views = {
        "jobs": jobs,
        "legs": legs,
        "segments": build_segments(jobs, legs),
        "classic_segments": build_classic_segments(jobs, legs),
        "good_archive": warehouse.good_archive.read(),
        "bad_archive": warehouse.bad_archive.read(),
        "quarantine": warehouse.quarantine.read(),
        "load_reports": warehouse.load_reports.read(),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)


def run_sql(spark: SparkSession, data_dir: str, query: str) -> DataFrame:
    """Run a Spark SQL query over a data directory's tables and trip segments."""
    register_views(spark, data_dir)
    return spark.sql(query)
