"""DuckDB reference SQL for the speed reports, using their default parameters."""

from tripledger.plans.shared_sql import drives_cte, best_and_worst_sql

TRIP_SEGMENTS = f"""WITH {drives_cte()}
SELECT job_id, end_leg_id, driver_id, depart_time, arrive_time, travel_seconds, dist, km, speed, kmh FROM drives"""

AVG_SPEED_BY_DAY = f"""WITH {drives_cte()}
SELECT arrive_time::DATE AS sdate, avg(speed) AS speed, count(*) AS num_segments FROM measurable GROUP BY 1"""

AVG_SPEED_BY_HOUR = f"""WITH {drives_cte()}
SELECT time_bucket(INTERVAL 1 HOUR, arrive_time) AS hour, avg(speed) AS speed, count(*) AS num_segments
FROM measurable GROUP BY 1"""

DAILY_SPEED_LEADERS = f"""WITH {drives_cte()},
means AS (
    SELECT arrive_time::DATE AS sdate, driver_id, avg(speed) AS speed, count(*) AS num_segments
    FROM measurable GROUP BY 1, 2)
{best_and_worst_sql("means", "speed", best="DESC", worst="ASC", per="sdate")}"""

MEDIAN_SPEED_LEADERS = f"""WITH {drives_cte()},
medians AS (SELECT driver_id, median(speed) AS median_speed, count(*) AS num_segments FROM measurable GROUP BY 1)
{best_and_worst_sql("medians", "median_speed", best="DESC", worst="ASC")}"""

SPEEDING_DRIVERS_80KMH = f"""WITH {drives_cte()}
SELECT driver_id, count(*) FILTER (kmh > 80) AS num_speeding, count(*) AS num_segments, max(kmh) AS max_kmh,
    min(arrive_time) FILTER (kmh > 80) AS first_time
FROM measurable GROUP BY 1 HAVING max_kmh > 80"""
