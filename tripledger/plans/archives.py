"""Reports that reconcile the good and bad archives (in ``archive_dir``, or else ``data_dir``) with the tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from tripledger.operators.skew import GroupLookup
from tripledger.operators.trips import (
    ARCHIVE_ORDER,
    compare_with_stored,
    mark_new_jobs,
    prefilter_stored_tables,
    deduplicate_jobs,
)
from tripledger.operators.validation import validate_lines, parse_valid_trips
from tripledger.sources.incoming import repartition_for_parsing
from tripledger.sources.scratch import materialize, staged
from tripledger.sources.warehouse import Warehouse, read_existing, read_jobs, read_trips

_STATUS = """CASE
    WHEN same_job IS NULL AND same_legs IS NULL THEN 'not_loaded'
    WHEN same_job IS NULL THEN 'job_missing'
    WHEN same_legs IS NULL THEN 'legs_missing'
    WHEN NOT same_job THEN 'job_differs'
    WHEN NOT same_legs THEN 'legs_differ'
    ELSE 'match'
END"""


def reconcile_archive(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Report whether the first version of each job in the good archive is stored complete and unchanged."""
    archived = read_existing(
        Warehouse(spark, data_dir, archive_dir).good_archive
    ).select(*ARCHIVE_ORDER)
    with staged(
        deduplicate_jobs(
            parse_valid_trips(repartition_for_parsing(archived)), ARCHIVE_ORDER
        )
    ) as first_versions:
        compared = compare_with_stored(first_versions, *read_trips(spark, data_dir))
        return materialize(
            compared.selectExpr("job_id", "num_lines", f"{_STATUS} AS status")
        )


def bad_archive_triage(
    spark: SparkSession, data_dir: str, archive_dir: str | None = None
) -> DataFrame:
    """Report why each distinct line in the bad archive fails validation, and whether its job has since been loaded."""
    rejected = (
        read_existing(Warehouse(spark, data_dir, archive_dir).bad_archive)
        .groupBy("run_date", expr("coalesce(line, '') AS line"))
        .agg(count("*").alias("copies"))
    )
    validated = materialize(
        validate_lines(repartition_for_parsing(rejected), values=["job_id"])
    )
    # Exclude lines without a job id from the join to avoid skew on the null key.
    lines_with_id = validated.filter("job_id IS NOT NULL")
    lines_without_id = validated.filter("job_id IS NULL")
    job_statuses = mark_new_jobs(
        lines_with_id.groupBy("job_id").count(),
        *prefilter_stored_tables(lines_with_id, read_jobs(spark, data_dir)),
    )
    return (
        GroupLookup(job_statuses, ["job_id"], "count")
        .join(lines_with_id)
        .unionByName(lines_without_id, allowMissingColumns=True)
        .selectExpr(
            "run_date",
            "line",
            "copies",
            "error_type",
            "job_id",
            "is_new IS FALSE AS now_stored",
        )
    )
