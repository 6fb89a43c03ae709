"""DuckDB SQL for the expected results of the streaming monitors once all rows have arrived."""

from tripledger.plans.shared_sql import (
    CHECKED_INCOMING_CTE,
    MEAN_WORK_SECONDS,
    STOPS_CTE,
    drives_cte,
)

STREAM_ERROR_COUNTS = f"""WITH {CHECKED_INCOMING_CTE}
SELECT time_bucket(INTERVAL 1 HOUR, landed_at) AS hour, coalesce(error_type, 'ok') AS outcome, count(*) AS num_lines
FROM checked GROUP BY 1, 2"""

STREAM_HOURLY_STOPS = f"""
SELECT time_bucket(INTERVAL 1 HOUR, arrive_time) AS hour, count(*) AS num_legs,
    count(*) FILTER (type = 'LOAD') AS num_loads, {MEAN_WORK_SECONDS} AS work_seconds
FROM legs GROUP BY 1"""

STREAM_JOB_TREND = """
SELECT days, start_time::DATE + age::INT AS last_day, count(*) AS num_jobs,
    count(*) FILTER (start_state = 'LOADED') AS num_started_loaded
FROM (SELECT *, unnest(range(days)) AS age FROM (SELECT *, unnest([7, 30]) AS days FROM jobs))
GROUP BY 1, 2"""

STREAM_DRIVER_LAST_POSITION = """
SELECT driver_id, job_id, end_time, end_state, end_xcoord, end_ycoord,
    count(*) OVER (PARTITION BY driver_id) AS num_jobs
FROM jobs QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY end_time DESC, job_id DESC) = 1"""

STREAM_DRIVER_WORK_TIME = f"""WITH {STOPS_CTE}
SELECT driver_id, count(*) AS num_stops, {MEAN_WORK_SECONDS} AS work_seconds,
    max(driver_stops.work_seconds) AS max_work_seconds
FROM driver_stops GROUP BY 1"""

# Treat each valid line as a separate trip, using absolute timestamps instead of wall-clock times.
STREAM_SPEEDING_ALERTS = f"""WITH {CHECKED_INCOMING_CTE},
sent_jobs AS (
    SELECT line_id AS job_id, checked.job_id AS sent_id, driver_id,
        start_instant AS start_time, end_instant AS end_time, start_xcoord, start_ycoord, end_xcoord, end_ycoord
    FROM checked WHERE is_good),
sent_legs AS (
    SELECT line_id AS job_id, leg, arrive_instant AS arrive_time, leave_instant AS leave_time, xcoord, ycoord
    FROM line_legs),
{drives_cte("sent_jobs", "sent_legs")}
SELECT sent_id AS job_id, driver_id, end_leg_id, max(kmh) AS max_kmh
FROM measurable WHERE kmh > 80 AND x0 + y0 + x1 + y1 IS NOT NULL GROUP BY 1, 2, 3"""
