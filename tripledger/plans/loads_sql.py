"""DuckDB SQL for the results of the load jobs, evaluated against the tables as they were before the load."""

from tripledger.plans.shared_sql import CHECKED_INCOMING_CTE, LOAD_INCOMING_CTE

CLASSIFY_LINES = f"WITH {CHECKED_INCOMING_CTE} SELECT line_id, file_name, error_type, is_good FROM checked"

CLASSIFY_LINES_STRICT = f"""WITH {CHECKED_INCOMING_CTE}
SELECT line_id, file_name, strict_error_type AS error_type, strict_error_type IS NULL AS is_good FROM checked"""

ARCHIVE_LINES = f"""WITH {CHECKED_INCOMING_CTE},
archived AS (
    SELECT 'good' AS archive, line, true AS is_old FROM good_archive
    UNION ALL SELECT 'bad', line, true FROM bad_archive
    UNION ALL SELECT if(is_good, 'good', 'bad'), line, false FROM checked)
SELECT archive, coalesce(line, '') AS line, count(*) FILTER (is_old) AS copies_before, count(*) AS copies_after
FROM archived GROUP BY 1, 2"""

LOAD_JOBS = f"WITH {LOAD_INCOMING_CTE} SELECT * FROM new_jobs"

LOAD_LEGS = f"WITH {LOAD_INCOMING_CTE} SELECT * FROM new_legs"
