"""DuckDB reference SQL for the trip-level reports."""

from tripledger.plans.shared_sql import (
    GREAT_CIRCLE_KM,
    STOPS_CTE,
    drives_cte,
    seconds_between_sql,
)

TRIP_SUMMARY = f"""WITH {STOPS_CTE}, {drives_cte()}
SELECT job_id, driver_id, coalesce(num_stops, 0) AS num_stops, coalesce(num_loads, 0) AS num_loads,
    {seconds_between_sql("start_time", "end_time")} AS duration_seconds, travel_seconds, work_seconds, km
FROM jobs
LEFT JOIN (
    SELECT job_id, count(*) AS num_stops, count(*) FILTER (type = 'LOAD') AS num_loads,
        sum(work_seconds) AS work_seconds
    FROM stops GROUP BY 1) USING (job_id)
LEFT JOIN (
    SELECT job_id, sum(travel_seconds) AS travel_seconds, sum(if(has_fixes, km, 0)) AS km
    FROM drives GROUP BY 1) USING (job_id)"""

STORED_TRIP_AUDIT = f"""WITH {drives_cte()},
cases AS (
    SELECT job_id, 'no_legs' AS issue FROM jobs ANTI JOIN legs USING (job_id)
    UNION ALL SELECT DISTINCT job_id, 'no_job' FROM legs ANTI JOIN jobs USING (job_id)
    UNION ALL SELECT job_id, 'leg_gap' FROM legs GROUP BY 1 HAVING list(leg ORDER BY leg) <> range(1, count(*) + 1)
    UNION ALL SELECT job_id, 'empty_unload' FROM jobs JOIN legs USING (job_id)
        WHERE start_state = 'UNLOADED' AND leg = 1 AND type = 'UNLOAD'
    UNION ALL SELECT job_id, 'negative_work' FROM legs WHERE leave_time < arrive_time
    UNION ALL SELECT job_id, 'no_fix' FROM points WHERE x = 0 AND y = 0
    UNION ALL SELECT job_id, 'negative_travel' FROM drives WHERE travel_seconds < 0)
SELECT job_id, issue, count(*) AS occurrences FROM cases GROUP BY ALL"""

SWAPPED_POSITIONS = f"""
WITH ends AS (
    SELECT job_id, driver_id, start_xcoord AS x0, start_ycoord AS y0 FROM jobs
    UNION ALL SELECT job_id, driver_id, end_xcoord, end_ycoord FROM jobs),
readings AS (
    SELECT *, false AS swapped, xcoord AS x1, ycoord AS y1 FROM legs UNION ALL SELECT *, true, ycoord, xcoord FROM legs)
SELECT leg_id, job_id, driver_id, xcoord, ycoord,
    min({GREAT_CIRCLE_KM}) FILTER (NOT swapped) AS stored_km, min({GREAT_CIRCLE_KM}) FILTER (swapped) AS swapped_km
FROM readings JOIN ends USING (job_id) WHERE x0 <> 0 OR y0 <> 0
GROUP BY ALL HAVING stored_km > 300 AND swapped_km <= 300"""
