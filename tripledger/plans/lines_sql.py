"""DuckDB SQL equivalents of the incoming line reports, using their default parameters."""

from tripledger.plans.shared_sql import (
    CHECKED_INCOMING_CTE,
    JOB_COLUMNS,
    LEG_COLUMNS,
    LOAD_INCOMING_CTE,
    seconds_between_sql,
)
from tripledger.schemas import JOBS_SCHEMA, LEGS_SCHEMA

FLATTEN_JOBS = f"WITH {CHECKED_INCOMING_CTE} SELECT line_id, {JOB_COLUMNS}, num_legs FROM checked WHERE is_good"

EXPLODE_LEGS = f"""WITH {CHECKED_INCOMING_CTE}
SELECT line_id, {LEG_COLUMNS} FROM checked JOIN line_legs USING (line_id) WHERE is_good"""

ERROR_COUNTS_BY_FILE = f"""WITH {CHECKED_INCOMING_CTE}
SELECT file_name, coalesce(error_type, 'ok') AS outcome, count(*) AS num_lines,
    count(*) / sum(count(*)) OVER (PARTITION BY file_name) AS share
FROM checked GROUP BY 1, 2"""

SCHEMA_VIOLATIONS = (
    f"WITH {CHECKED_INCOMING_CTE} SELECT line_id, parent, member, rule FROM faults"
)

LEG_SEQUENCE_FAULTS = f"""WITH {CHECKED_INCOMING_CTE}
SELECT line_id, num_legs, too_many, first_missing, has_repeat
FROM numbering WHERE too_many OR has_repeat OR first_missing IS NOT NULL"""

TIMING_VIOLATIONS = f"""WITH {CHECKED_INCOMING_CTE}
SELECT line_id, comparison, leg, {seconds_between_sql("later", "earlier")} AS overlap_seconds, leg <> 1 AS source_checks
FROM late_pairs JOIN checked USING (line_id) WHERE coalesce(error_type, 'ok') IN ('ok', 'timings', 'loading')"""

STRICT_RULE_IMPACT = f"""WITH {CHECKED_INCOMING_CTE}
SELECT coalesce(error_type, 'ok') AS source_outcome, coalesce(strict_error_type, 'ok') AS strict_outcome,
    count(*) AS num_lines, count(DISTINCT file_name) AS num_files,
    source_outcome IN ('ok', 'loading') AND strict_outcome <> 'ok' AS newly_refused
FROM checked GROUP BY 1, 2"""

BATCH_DUPLICATES = f"""WITH {CHECKED_INCOMING_CTE}
SELECT job_id, count(*) AS num_lines, count(DISTINCT line) AS num_versions, count(DISTINCT file_name) AS num_files,
    first(line_id ORDER BY file_name, line, line_id) AS kept_line_id,
    job_id IN (SELECT job_id FROM jobs) AS already_stored
FROM checked WHERE is_loadable GROUP BY job_id HAVING count(*) > 1"""

LANDING_DELAY = f"""WITH {CHECKED_INCOMING_CTE},
delays AS (SELECT landed_at, {seconds_between_sql("end_time", "landed_at")} AS delay FROM checked WHERE is_good)
SELECT landed_at::DATE AS landed_date, count(*) AS num_lines, median(delay) AS median_delay_seconds,
    max(delay) AS max_delay_seconds, count(*) FILTER (delay > 86400) AS num_late
FROM delays GROUP BY 1"""

_TABLE_FIELDS = [
    (table, field)
    for table, schema in (("jobs", JOBS_SCHEMA), ("legs", LEGS_SCHEMA))
    for field in schema
]
_CONSTRAINT_CHECKS = [
    *(
        (table, field.name, "not_null", f"count(*) - count({field.name})")
        for table, field in _TABLE_FIELDS
    ),
    *(
        (
            table,
            field.name,
            "max_length",
            f"count(*) FILTER (length({field.name}) > 255)",
        )
        for table, field in _TABLE_FIELDS
        if field.dataType.typeName() == "string"
    ),
    ("jobs", "job_id", "primary_key", "count(*) - count(DISTINCT job_id)"),
    ("legs", "leg_id", "primary_key", "count(*) - count(DISTINCT leg_id)"),
]

CONSTRAINT_AUDIT = f"""WITH {CHECKED_INCOMING_CTE},
all_jobs AS MATERIALIZED (SELECT * FROM jobs UNION ALL SELECT {JOB_COLUMNS} FROM checked WHERE is_good),
all_legs AS MATERIALIZED (
    SELECT * FROM legs UNION ALL SELECT {LEG_COLUMNS} FROM checked JOIN line_legs USING (line_id) WHERE is_good)
""" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, {violations} AS violations,
        count(*) AS num_rows FROM all_{table}"""
    for table, column, rule, violations in _CONSTRAINT_CHECKS
)


def _unpivot_members_sql(keys: str, jobs_table: str, legs_table: str) -> str:
    """Build SQL that unpivots the given trip tables to one row per field, with one value column per data type."""
    column_by_type = {"string": "text", "timestamp_ntz": "time", "double": "number"}
    return " UNION ALL BY NAME ".join(
        f"""SELECT {keys}, {leg} AS leg, '{field.name}' AS member, {field.name} AS {column_by_type[field.dataType.typeName()]}
        FROM {table}"""
        for table, leg, fields in (
            (jobs_table, "0", JOBS_SCHEMA.fields[1:]),
            (legs_table, "leg", LEGS_SCHEMA.fields[3:]),
        )
        for field in fields
    )


JOB_VERSION_CHANGES = f"""WITH {LOAD_INCOMING_CTE},
loadable AS (FROM checked WHERE is_loadable),
sent AS ({_unpivot_members_sql("line_id, job_id", "loadable", "loadable JOIN line_legs USING (line_id)")}),
after_load AS ({_unpivot_members_sql("job_id", "(FROM jobs UNION ALL FROM new_jobs)", "(FROM legs UNION ALL FROM new_legs)")}),
kept AS (SELECT line_id, after_load.* FROM loadable JOIN after_load USING (job_id))
SELECT line_id, job_id, leg, member,
    CASE WHEN kept.member IS NULL THEN 'added' WHEN sent.member IS NULL THEN 'removed' ELSE 'changed' END AS change,
    kept.text AS kept_text, sent.text AS sent_text, kept.time AS kept_time, sent.time AS sent_time,
    kept.number AS kept_number, sent.number AS sent_number, job_id IN (SELECT job_id FROM jobs) AS already_stored
FROM kept FULL JOIN sent USING (line_id, job_id, leg, member)
WHERE (kept.text, kept.time, kept.number) IS DISTINCT FROM (sent.text, sent.time, sent.number)"""
