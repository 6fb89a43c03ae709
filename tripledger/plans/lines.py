"""Profiling and data quality reports for incoming lines that have not been loaded yet.

The reports are read-only and use the lines from ``.txt`` files in the ``incoming_lines`` table.
``check_incoming_folder`` builds that table from a folder of text files.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    first,
    lit,
    min_by,
    sha2,
    struct,
    to_date,
    unhex,
)

from tripledger.functions.clock import SECONDS_PER_HOUR, seconds_between
from tripledger.operators.audits import count_constraint_violations
from tripledger.operators.diagnosis import (
    find_format_violations,
    find_numbering_violations,
    find_timing_violations,
)
from tripledger.operators.quantiles import staged_exact_quantiles
from tripledger.operators.skew import fits_broadcast
from tripledger.operators.trips import (
    ARRIVAL_ORDER,
    validate_for_loading,
    deduplicate_jobs_adaptive,
    to_job_rows,
    to_leg_rows,
    mark_new_jobs,
    prefilter_stored_tables,
    find_duplicate_job_ids,
    with_stored_aggregates,
)
from tripledger.operators.validation import (
    Rules,
    validate_lines,
    error_type,
    parse_valid_trips,
    with_outcome,
)
from tripledger.operators.versions import (
    job_values_struct,
    collect_leg_values,
    diff_trip_members,
)
from tripledger.schemas import JOBS_SCHEMA, PRIMARY_KEYS
from tripledger.sources.incoming import read_incoming_lines
from tripledger.sources.scratch import materialize, staged
from tripledger.sources.warehouse import read_jobs, read_trips


def flatten_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid line into a typed job row, without deduplication."""
    trips = parse_valid_trips(
        read_incoming_lines(spark, data_dir),
        [*JOBS_SCHEMA.names, "size(legs) AS num_legs"],
    )
    return trips.select("line_id", *JOBS_SCHEMA.names, "num_legs")


def explode_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each valid line into one typed row per leg, without deduplication."""
    return to_leg_rows(
        parse_valid_trips(read_incoming_lines(spark, data_dir), ["job_id", "legs"]),
        keep=["line_id"],
    )


def error_counts_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of each file's lines by validation outcome."""
    return (
        with_outcome(read_incoming_lines(spark, data_dir))
        .groupBy("file_name", "outcome")
        .agg(count("*").alias("num_lines"))
        .withColumn(
            "share",
            col("num_lines") / F.sum("num_lines").over(Window.partitionBy("file_name")),
        )
    )


def schema_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field that violates the trip schema, so that a sender can fix all errors at once."""
    return find_format_violations(read_incoming_lines(spark, data_dir))


def leg_sequence_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines with too many legs, a gap in the leg numbering or a duplicate leg."""
    return find_numbering_violations(read_incoming_lines(spark, data_dir))


def timing_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every out-of-order timestamp pair, including the pair that the standard rules do not check."""
    return find_timing_violations(read_incoming_lines(spark, data_dir))


def strict_rule_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare validation outcomes under the standard rules (``source_outcome``) and the strict rules."""
    strict_outcome = f"coalesce({error_type(Rules.STRICT)}, 'ok') AS strict_outcome"
    return (
        validate_lines(read_incoming_lines(spark, data_dir), values=[strict_outcome])
        .groupBy(expr("coalesce(error_type, 'ok') AS source_outcome"), "strict_outcome")
        .agg(
            count("*").alias("num_lines"),
            count_distinct("file_name").alias("num_files"),
            expr("bool_and(is_good AND strict_outcome != 'ok') AS newly_refused"),
        )
    )


def batch_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate jobs in the batch, along with the line that a load would keep for each.

    Jobs are counted by ID first, so raw lines are compared only for duplicates. Partial aggregation
    limits each task to shuffling one line per job.
    """
    loadable = validate_for_loading(
        read_incoming_lines(spark, data_dir), values=["job_id"]
    ).filter("is_loadable")
    with staged(loadable.select("job_id", "line_id", *ARRIVAL_ORDER)) as lines, staged(
        find_duplicate_job_ids(lines)
    ) as ids:
        duplicates = lines.join(
            broadcast(ids) if fits_broadcast(ids) else ids, "job_id", "left_semi"
        ).groupBy("job_id")
        first_lines = duplicates.agg(
            min_by("line_id", struct(*ARRIVAL_ORDER, "line_id")).alias("kept_line_id")
        )
        counts = duplicates.agg(
            count("*").alias("num_lines"),
            count_distinct(unhex(sha2("line", 256))).alias("num_versions"),
            count_distinct("file_name").alias("num_files"),
        )
        flagged = mark_new_jobs(
            counts.join(first_lines, "job_id"),
            *prefilter_stored_tables(ids, read_jobs(spark, data_dir)),
        )
        return materialize(
            flagged.selectExpr("* EXCEPT (is_new)", "NOT is_new AS already_stored")
        )


def job_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each loadable line, field by field, against the trip that a load would keep for its job.

    The baseline job row and legs each come from the stored tables if present, and otherwise from the job's
    first line. The result helps decide whether corrections should replace stored trips.
    """
    loadable = validate_for_loading(read_incoming_lines(spark, data_dir)).filter(
        "is_loadable"
    )
    incoming = loadable.select(
        "line_id",
        "job_id",
        *ARRIVAL_ORDER,
        job_values_struct().alias("sent_job"),
        "legs",
    )
    with staged(incoming.withColumnRenamed("legs", "sent_legs")) as lines:
        jobs, legs = prefilter_stored_tables(lines, *read_trips(spark, data_dir))
        deduped = with_stored_aggregates(
            deduplicate_jobs_adaptive(lines),
            jobs,
            first(job_values_struct()).alias("stored_job"),
        )
        baseline = with_stored_aggregates(
            deduped, legs, collect_leg_values().alias("stored_legs")
        ).selectExpr(
            "job_id",
            "coalesce(stored_job, sent_job) AS kept_job",
            "coalesce(stored_legs, sent_legs) AS kept_legs",
            "stored_job IS NOT NULL AS already_stored",
            "num_lines > 1 OR stored_job IS NOT NULL OR stored_legs IS NOT NULL AS may_differ",
        )
        # Stage the baseline: Spark can split a skewed job_id when joining to a table, but not to an aggregate.
        with staged(baseline.filter("may_differ").drop("may_differ")) as baseline_trips:
            changes = diff_trip_members(
                lines.drop(*ARRIVAL_ORDER).join(baseline_trips, "job_id")
            )
            return materialize(
                changes.select(
                    "line_id", "job_id", *changes.columns[3:], "already_stored"
                )
            )


def constraint_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the primary key, not-null and length violations that appending every valid line as is would cause."""
    jobs, legs = read_trips(spark, data_dir)
    with staged(
        parse_valid_trips(read_incoming_lines(spark, data_dir)).select(
            *JOBS_SCHEMA.names, "legs"
        )
    ) as trips:
        tables = {
            "jobs": jobs.unionByName(to_job_rows(trips)),
            "legs": legs.unionByName(to_leg_rows(trips)),
        }
        audits = (
            count_constraint_violations(df, PRIMARY_KEYS[name]).select(
                lit(name).alias("table_name"), "*"
            )
            for name, df in tables.items()
        )
        return materialize(reduce(DataFrame.unionByName, audits))


def landing_delay(
    spark: SparkSession, data_dir: str, late_after_hours: float = 24.0
) -> DataFrame:
    """Summarise the delay from trip end to landing by landing date, to assess the completeness of recent reports."""
    delays = parse_valid_trips(
        read_incoming_lines(spark, data_dir), ["end_time"]
    ).select(
        to_date("landed_at").alias("landed_date"),
        seconds_between("end_time", "landed_at").alias("delay"),
    )
    extra_aggs = [
        count("*").alias("num_lines"),
        F.max("delay").alias("max_delay_seconds"),
        count_if(col("delay") > late_after_hours * SECONDS_PER_HOUR).alias("num_late"),
    ]
    return staged_exact_quantiles(
        delays, ["landed_date"], "delay", {"median_delay_seconds": 0.5}, extra_aggs
    ).select(
        "landed_date",
        "num_lines",
        "median_delay_seconds",
        "max_delay_seconds",
        "num_late",
    )
