"""DuckDB reference SQL for the results of the maintenance jobs, computed from the tables before each job runs."""

from tripledger.plans.shared_sql import (
    CHECKED_GOOD_ARCHIVE_CTE,
    CHECKED_INCOMING_CTE,
    DIFFERENCES_CTE,
    JOB_COLUMNS,
    LOAD_INCOMING_CTE,
    load_cte,
)

BACKFILL_FROM_ARCHIVE = f"""WITH {CHECKED_GOOD_ARCHIVE_CTE}, {load_cte("run_date, line")}
SELECT * FROM (
    SELECT job_id, run_date, driver_id, job_id IN (SELECT job_id FROM new_jobs) AS job_added,
        (SELECT count(*) FROM new_legs WHERE new_legs.job_id = winners.job_id) AS legs_added
    FROM winners)
WHERE job_added OR legs_added > 0"""

UPSERT_CORRECTED_TRIPS = f"""WITH {CHECKED_INCOMING_CTE}, {load_cte("file_name DESC, line DESC")}, {DIFFERENCES_CTE}
SELECT *, (SELECT count(*) FROM legs WHERE legs.job_id = jobs.job_id) AS num_legs, 'untouched' AS action
FROM jobs ANTI JOIN winners USING (job_id)
UNION ALL
SELECT {JOB_COLUMNS}, num_legs, CASE
    WHEN job_id NOT IN (SELECT job_id FROM jobs) THEN 'inserted'
    WHEN job_id IN (SELECT job_id FROM job_differences UNION SELECT job_id FROM leg_differences) THEN 'updated'
    ELSE 'unchanged' END
FROM winners"""

REFRESH_DAILY_DRIVER_TOTALS = f"""WITH {LOAD_INCOMING_CTE}
SELECT driver_id, start_time::DATE AS sdate, count(DISTINCT job_id) AS num_jobs, count(leg) AS num_stops,
    coalesce(sum(epoch_us(leave_time) - epoch_us(arrive_time)) / 1e6, 0) AS work_seconds
FROM (SELECT * FROM jobs UNION ALL SELECT * FROM new_jobs)
LEFT JOIN (SELECT * FROM legs UNION ALL SELECT * FROM new_legs) USING (job_id)
GROUP BY 1, 2"""

STORE_BY_DAY = """
SELECT table_name, time::DATE AS sdate, count(*) AS num_rows, count(DISTINCT job_id) AS num_jobs,
    min(time) AS first_time, max(time) AS last_time
FROM (
    SELECT 'jobs' AS table_name, job_id, start_time AS time FROM jobs
    UNION ALL SELECT 'legs', job_id, arrive_time FROM legs)
GROUP BY 1, 2"""

_TABLE_ROW_COUNTS = "SELECT 'jobs' AS table_name, count(*) AS num_rows FROM jobs UNION ALL SELECT 'legs', count(*) FROM legs"
STORE_BY_JOB = _TABLE_ROW_COUNTS
COMPACT_TRIP_TABLES = _TABLE_ROW_COUNTS

EXPIRE_OLD_TRIPS = """
WITH live AS (
    SELECT job_id FROM jobs WHERE start_time >= '2024-04-01' OR end_time >= '2024-04-01'
    UNION SELECT job_id FROM legs WHERE arrive_time >= '2024-04-01' OR leave_time >= '2024-04-01')
SELECT store, sdate, count(*) FILTER (stays) AS rows_kept, count(*) FILTER (NOT stays) AS rows_moved
FROM (
    SELECT 'jobs' AS store, start_time::DATE AS sdate, job_id IN (FROM live) AS stays FROM jobs
    UNION ALL SELECT 'legs', arrive_time::DATE, job_id IN (FROM live) FROM legs
    UNION ALL SELECT 'good_archive', run_date, run_date >= '2024-04-01' FROM good_archive
    UNION ALL SELECT 'bad_archive', run_date, run_date >= '2024-04-01' FROM bad_archive)
GROUP BY 1, 2"""
