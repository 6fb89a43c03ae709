"""DuckDB SQL equivalents of the driver reports, using their default parameters."""

from tripledger.plans.shared_sql import (
    GREAT_CIRCLE_KM,
    MEAN_WORK_SECONDS,
    STOPS_CTE,
    drives_cte,
    best_and_worst_sql,
    seconds_between_sql,
)


def driver_report_sql(jobs_table: str, legs_table: str) -> str:
    """Build SQL for each driver's job count, stop count, mean work time and mean speed over the given tables."""
    return f"""WITH {drives_cte(jobs_table, legs_table)}
    SELECT driver_id, num_jobs, coalesce(num_stops, 0) AS num_stops, work_seconds, speed
    FROM (SELECT driver_id, count(*) AS num_jobs FROM {jobs_table} GROUP BY 1)
    LEFT JOIN (
        SELECT driver_id, count(*) AS num_stops, {MEAN_WORK_SECONDS} AS work_seconds
        FROM {legs_table} JOIN {jobs_table} USING (job_id) GROUP BY 1) USING (driver_id)
    LEFT JOIN (SELECT driver_id, avg(speed) AS speed FROM measurable GROUP BY 1) USING (driver_id)"""


DRIVER_REPORT = driver_report_sql("jobs", "legs")

DRIVER_MEDIANS = f"""WITH {STOPS_CTE}, {drives_cte()}
SELECT * REPLACE (coalesce(num_segments, 0) AS num_segments)
FROM (SELECT driver_id, count(*) AS num_stops, median(work_seconds) AS median_work_seconds FROM driver_stops GROUP BY 1)
LEFT JOIN (SELECT driver_id, count(*) AS num_segments, median(speed) AS median_speed FROM measurable GROUP BY 1)
    USING (driver_id)"""

MEDIAN_WORK_TIME_LEADERS = f"""WITH {STOPS_CTE},
medians AS (
    SELECT driver_id, median(work_seconds) AS median_seconds, count(*) AS num_stops FROM driver_stops GROUP BY 1)
{best_and_worst_sql("medians", "median_seconds", best="ASC", worst="DESC")}"""

DAILY_WORK_TIME_LEADERS = f"""WITH {STOPS_CTE},
means AS (
    SELECT arrive_time::DATE AS sdate, driver_id, {MEAN_WORK_SECONDS} AS work_seconds, count(*) AS num_stops
    FROM driver_stops GROUP BY 1, 2)
{best_and_worst_sql("means", "work_seconds", best="ASC", worst="DESC", per="sdate")}"""

_DRIVER_WEEK = "driver_id, date_trunc('week', start_time)::DATE AS week_start"

DRIVER_SCORECARD = f"""WITH {STOPS_CTE}, {drives_cte()}
SELECT driver_id, week_start, num_jobs, coalesce(num_stops, 0) AS num_stops, median_work_seconds,
    coalesce(total_km, 0) AS km, total_km / hours AS kmh, coalesce(num_speeding, 0) AS num_speeding
FROM (SELECT {_DRIVER_WEEK}, count(*) AS num_jobs FROM jobs GROUP BY 1, 2)
LEFT JOIN (
    SELECT {_DRIVER_WEEK}, count(*) AS num_stops, median(work_seconds) AS median_work_seconds
    FROM driver_stops GROUP BY 1, 2) USING (driver_id, week_start)
LEFT JOIN (
    SELECT {_DRIVER_WEEK}, sum(km) AS total_km, sum(travel_seconds) / 3600 AS hours,
        count(*) FILTER (kmh > 80) AS num_speeding
    FROM measurable GROUP BY 1, 2) USING (driver_id, week_start)"""

EMPTY_RUNNING = f"""WITH {drives_cte()}
SELECT driver_id, sum(km) AS total_km,
    coalesce(sum(km) FILTER (
        from_place = 0 AND start_state = 'UNLOADED' OR end_leg_id = 999 AND end_state = 'UNLOADED'), 0) AS empty_km,
    empty_km / nullif(total_km, 0) AS empty_share
FROM measurable GROUP BY 1"""

DRIVER_JOB_OVERLAPS = """
WITH timed AS (SELECT * FROM jobs WHERE end_time > start_time)
SELECT a.job_id, a.driver_id, count(*) AS num_overlaps
FROM timed a JOIN timed b
    ON a.driver_id = b.driver_id AND a.job_id <> b.job_id AND a.start_time < b.end_time AND b.start_time < a.end_time
GROUP BY 1, 2"""

DRIVER_SHIFTS = """
WITH openers AS (
    SELECT DISTINCT driver_id, start_time AS shift_start FROM jobs a
    WHERE NOT EXISTS (
        SELECT 1 FROM jobs b
        WHERE b.driver_id = a.driver_id AND b.start_time < a.start_time
            AND a.start_time <= greatest(b.start_time, b.end_time) + INTERVAL 2 HOUR))
SELECT jobs.driver_id, shift_start, max(greatest(start_time, end_time)) AS shift_end, count(*) AS num_jobs
FROM jobs ASOF JOIN openers ON jobs.driver_id = openers.driver_id AND start_time >= shift_start
GROUP BY 1, 2"""

DRIVER_ID_VARIANTS = """
SELECT driver_id, num_jobs,
    first_value(driver_id) OVER alike AS usual_id, first_value(num_jobs) OVER alike AS usual_num_jobs
FROM (SELECT driver_id, count(*) AS num_jobs FROM jobs GROUP BY 1)
WINDOW alike AS (PARTITION BY lower(trim(driver_id, ' ')) ORDER BY num_jobs DESC, driver_id)
QUALIFY driver_id <> usual_id"""

BETWEEN_JOB_MOVES = f"""
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY driver_id ORDER BY start_time, end_time, job_id) AS place FROM jobs),
moves AS (
    SELECT b.job_id, a.job_id AS prev_job_id, b.driver_id, {seconds_between_sql("a.end_time", "b.start_time")} AS idle_seconds,
        a.end_xcoord AS x0, a.end_ycoord AS y0, b.start_xcoord AS x1, b.start_ycoord AS y1,
        a.end_state <> b.start_state AS cargo_changed
    FROM numbered a JOIN numbered b ON a.driver_id = b.driver_id AND a.place + 1 = b.place)
SELECT * EXCLUDE (x0, y0, x1, y1),
    CASE WHEN (x0 <> 0 OR y0 <> 0) AND (x1 <> 0 OR y1 <> 0) THEN {GREAT_CIRCLE_KM} END AS km,
    CASE WHEN idle_seconds > 0 THEN km / (idle_seconds / 3600) END AS kmh
FROM moves"""
