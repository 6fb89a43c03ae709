"""Convert parsed trips to table rows, deduplicate them by job and compare them with the stored tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    concat_ws,
    count,
    expr,
    first,
    inline,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
)

from tripledger.functions.json_values import has_lone_surrogate
from tripledger.operators.skew import fits_broadcast, outweighs_broadcast
from tripledger.operators.validation import TRIP_COLUMNS, Rules, validate_lines
from tripledger.schemas import JOBS_SCHEMA, LEGS_SCHEMA, MAX_TEXT_LENGTH
from tripledger.sources.scratch import checkpoint

# Versions of a job are ordered by file name, which sorts by arrival. The raw line breaks ties, so that
# deduplication does not depend on read order.
ARRIVAL_ORDER = ("file_name", "line")
ARCHIVE_ORDER = ("run_date", "line")

_LEG_VALUES = [name for name in LEGS_SCHEMA.names if name not in ("leg_id", "job_id")]

# A number that overflows a double is parsed as infinity, and a lone surrogate as "?", which would make
# distinct ids collide. The last leg has the longest leg id.
_FITS_TABLES = f"""has_numeric_positions
    AND greatest(abs(start_xcoord), abs(start_ycoord), abs(end_xcoord), abs(end_ycoord)) < DOUBLE('inf')
    AND forall(legs, leg -> greatest(abs(leg.xcoord), abs(leg.ycoord)) < DOUBLE('inf'))
    AND NOT ((contains(job_id, '?') OR contains(driver_id, '?')) AND {has_lone_surrogate("line")})
    AND length(driver_id) <= {MAX_TEXT_LENGTH}
    AND length(concat(job_id, '_', size(legs))) <= {MAX_TEXT_LENGTH}"""


def validate_for_loading(
    lines: DataFrame,
    rules: Rules = Rules.STANDARD,
    values: Sequence[str] = TRIP_COLUMNS,
) -> DataFrame:
    """Validate and parse lines, and add ``is_loadable``: the line is valid and meets the table constraints."""
    validated = validate_lines(
        lines, rules, [*values, f"{_FITS_TABLES} AS fits_tables"]
    )
    return validated.selectExpr(
        "* EXCEPT (fits_tables)", "is_good AND fits_tables AS is_loadable"
    )


def to_job_rows(trips: DataFrame) -> DataFrame:
    """Project trips onto the jobs table schema."""
    return trips.select(*JOBS_SCHEMA.names)


def to_leg_rows(
    trips: DataFrame, legs: str = "legs", keep: Sequence[str] = ()
) -> DataFrame:
    """Explode an array of legs into rows of the legs table, preceded by the columns named in ``keep``."""
    return (
        trips.select(*keep, "job_id", inline(legs))
        .withColumn("leg_id", concat_ws("_", "job_id", "leg"))
        .select(*keep, *LEGS_SCHEMA.names)
    )


def deduplicate_jobs(
    trips: DataFrame, order: Sequence[str] = ARRIVAL_ORDER, latest: bool = False
) -> DataFrame:
    """Return the first (or ``latest``) version of each job, without the raw line; ``num_lines`` counts the versions.

    This uses an aggregate rather than a window, so each task shuffles one row per job regardless of
    how many duplicates the job has.
    """
    agg_func = max_by if latest else min_by
    values = struct(*(name for name in trips.columns if name not in ("job_id", "line")))
    return (
        trips.groupBy("job_id")
        .agg(
            agg_func(values, struct(*order)).alias("version"),
            count("*").alias("num_lines"),
        )
        .select("job_id", "version.*", "num_lines")
    )


def find_duplicate_job_ids(trips: DataFrame) -> DataFrame:
    """Return each ``job_id`` that occurs more than once. Only the ids are shuffled."""
    return trips.groupBy("job_id").count().filter("count > 1").select("job_id")


def deduplicate_jobs_adaptive(
    trips: DataFrame, order: Sequence[str] = ARRIVAL_ORDER, latest: bool = False
) -> DataFrame:
    """Deduplicate like ``deduplicate_jobs``, shuffling less where possible. ``trips`` should be cheap to rescan.

    Most jobs have no duplicates. If the batch is large and its duplicate ids fit in a broadcast, only their
    rows are sorted and shuffled, and the raw lines of all other jobs bypass the shuffle.
    """
    if not outweighs_broadcast(trips) or not fits_broadcast(
        duplicate_ids := checkpoint(find_duplicate_job_ids(trips))
    ):
        return deduplicate_jobs(trips, order, latest)
    unique_trips = trips.join(broadcast(duplicate_ids), "job_id", "left_anti").drop(
        "line"
    )
    deduplicated = deduplicate_jobs(
        trips.join(broadcast(duplicate_ids), "job_id", "left_semi"), order, latest
    )
    return deduplicated.unionByName(unique_trips.withColumn("num_lines", lit(1)))


def prefilter_stored_tables(trips: DataFrame, *tables: DataFrame) -> list[DataFrame]:
    """Prefilter stored tables for a join with ``trips``, which should be cheap to rescan.

    If any table is large and the trips' job ids fit in a broadcast, a broadcast semi-join drops the rows of all
    other jobs during the scan. A batch then never shuffles the full history, regardless of its size. Otherwise
    the tables are returned unfiltered.
    """
    job_ids = trips.select("job_id")
    if not (any(map(outweighs_broadcast, tables)) and fits_broadcast(job_ids)):
        return list(tables)
    return [table.join(broadcast(job_ids), "job_id", "left_semi") for table in tables]


def with_stored_aggregates(
    trips: DataFrame, stored: DataFrame, *agg_exprs: Column
) -> DataFrame:
    """Add aggregates over each trip's rows in a stored table; they are null if it has none."""
    return trips.join(stored.groupBy("job_id").agg(*agg_exprs), "job_id", "left")


def mark_new_jobs(trips: DataFrame, jobs: DataFrame) -> DataFrame:
    """Add ``is_new``, which is true if the trip's job is not in the jobs table."""
    joined = with_stored_aggregates(trips, jobs, count("*").alias("stored"))
    return joined.selectExpr("* EXCEPT (stored)", "stored IS NULL AS is_new")


def mark_new_rows(
    trips: DataFrame, stored: DataFrame, rules: Rules = Rules.STANDARD
) -> DataFrame:
    """Add ``is_new`` and ``new_legs`` from the ``has_job`` and ``leg_mask`` of ``stored``, aggregated per job.

    Under the standard rules each table is checked independently, so a trip adds all its legs if none are stored.
    Under the strict rules a new job adds only its missing legs, and an existing job adds none.
    """
    joined = with_stored_aggregates(
        trips,
        stored,
        expr("bool_or(has_job) AS has_job"),
        expr("bit_or(leg_mask) AS leg_mask"),
    )
    if rules == Rules.STRICT:
        new_legs = "filter(legs, leg -> has_job IS NOT TRUE AND bit_get(zeroifnull(leg_mask), leg.leg) = 0)"
    else:
        new_legs = "IF(zeroifnull(leg_mask) = 0, legs, array())"
    return joined.selectExpr(
        "* EXCEPT (has_job, leg_mask)",
        "has_job IS NOT TRUE AS is_new",
        f"{new_legs} AS new_legs",
    )


def compare_with_stored(
    trips: DataFrame, jobs: DataFrame, legs: DataFrame
) -> DataFrame:
    """Add ``same_job`` and ``same_legs``: whether the stored rows exactly match the trip's values.

    Each is null if its table has no rows for the job. ``trips`` should be cheap to rescan.
    """
    jobs, legs = prefilter_stored_tables(trips, jobs, legs)
    job_struct = struct(*JOBS_SCHEMA.names)
    stored_legs = sort_array(collect_list(struct(*_LEG_VALUES)))
    joined = with_stored_aggregates(trips, jobs, first(job_struct).alias("stored_job"))
    joined = with_stored_aggregates(joined, legs, stored_legs.alias("stored_legs"))
    return joined.select(
        *trips.columns,
        (col("stored_job") == job_struct).alias("same_job"),
        (col("stored_legs") == col("legs")).alias("same_legs"),
    )


def with_leg_count(
    jobs: DataFrame, legs: DataFrame, name: str = "num_legs"
) -> DataFrame:
    """Add the number of rows that each job has in ``legs``."""
    leg_counts = legs.groupBy("job_id").agg(count("*").alias(name))
    return jobs.join(leg_counts, "job_id", "left").fillna(0, [name])
