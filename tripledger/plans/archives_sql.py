"""DuckDB SQL equivalents of the archive reports."""

from tripledger.plans.shared_sql import (
    CHECKED_GOOD_ARCHIVE_CTE,
    DIFFERENCES_CTE,
    checked_lines_cte,
    load_cte,
)

RECONCILE_ARCHIVE = f"""WITH {CHECKED_GOOD_ARCHIVE_CTE}, {load_cte("run_date, line", eligible="is_good")}, {DIFFERENCES_CTE}
SELECT job_id, count(*) AS num_lines, CASE
    WHEN job_id NOT IN (SELECT job_id FROM jobs UNION SELECT job_id FROM legs) THEN 'not_loaded'
    WHEN job_id NOT IN (SELECT job_id FROM jobs) THEN 'job_missing'
    WHEN job_id NOT IN (SELECT job_id FROM legs) THEN 'legs_missing'
    WHEN job_id IN (SELECT job_id FROM job_differences) THEN 'job_differs'
    WHEN job_id IN (SELECT job_id FROM leg_differences) THEN 'legs_differ'
    ELSE 'match' END AS status
FROM checked WHERE is_good GROUP BY job_id"""

_DISTINCT_BAD_LINES = """SELECT row_number() OVER () AS line_id, *
    FROM (SELECT run_date, coalesce(line, '') AS line, count(*) AS copies FROM bad_archive GROUP BY 1, 2)"""

BAD_ARCHIVE_TRIAGE = f"""WITH {checked_lines_cte(_DISTINCT_BAD_LINES)}
SELECT run_date, line, copies, error_type, job_id, coalesce(job_id IN (SELECT job_id FROM jobs), false) AS now_stored
FROM checked"""
