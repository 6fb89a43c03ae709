"""Reports on the rows that loads have appended to a warehouse's base tables, read back from storage."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tripledger.operators.trips import prefilter_stored_tables, with_leg_count
from tripledger.schemas import JOBS_SCHEMA
from tripledger.sources.tables import Table
from tripledger.sources.warehouse import Warehouse

_STORES = ("jobs", "legs", "good_archive", "bad_archive")


def all_jobs(warehouse: Warehouse) -> DataFrame:
    """Return every job with its ``num_legs`` and an ``is_new`` flag."""
    jobs, legs = warehouse.trip_tables()
    return with_leg_count(_union_with_new_flag(jobs), legs.read()).select(
        *JOBS_SCHEMA.names, "num_legs", "is_new"
    )


def new_jobs(warehouse: Warehouse) -> DataFrame:
    """Return the appended jobs. ``num_legs`` includes any legs that were stored before the job."""
    jobs, legs = warehouse.trip_tables()
    appended_jobs = jobs.read_appended()
    return with_leg_count(
        appended_jobs, *prefilter_stored_tables(appended_jobs, legs.read())
    )


def new_trips(warehouse: Warehouse) -> DataFrame:
    """Return the appended jobs. ``legs_added`` counts the legs appended for each job."""
    jobs, legs = warehouse.trip_tables()
    return with_leg_count(jobs.read_appended(), legs.read_appended(), "legs_added")


def get_row_count_changes(warehouse: Warehouse) -> DataFrame:
    """Return ``rows_before`` and ``rows_after`` for each ``store``: the two trip tables and the two archives."""
    counts = (
        _union_with_new_flag(getattr(warehouse, table_name)).selectExpr(
            f"'{table_name}' AS store",
            "count_if(NOT is_new) AS rows_before",
            "count(*) AS rows_after",
        )
        for table_name in _STORES
    )
    return reduce(DataFrame.union, counts)


def _union_with_new_flag(table: Table) -> DataFrame:
    history = table.read_history()
    appended = table.read_appended()
    return history.withColumn("is_new", lit(False)).union(
        appended.withColumn("is_new", lit(True))
    )
