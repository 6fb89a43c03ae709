"""DuckDB SQL equivalents of the non-iterative geospatial reports, using their default parameters."""

from tripledger.plans.shared_sql import STOPS_CTE, drives_cte

STOP_HOTSPOTS = f"""WITH {STOPS_CTE},
located AS (
    SELECT *, count(*) OVER (PARTITION BY zone_x, zone_y, hour(arrive_time)) AS stops_in_hour
    FROM stops LEFT JOIN jobs USING (job_id) WHERE has_fix)
SELECT zone_x, zone_y, count(*) AS num_stops, count(*) FILTER (type = 'LOAD') AS num_loads,
    count(DISTINCT driver_id) AS num_drivers, median(work_seconds) AS median_work_seconds,
    first(hour(arrive_time) ORDER BY stops_in_hour DESC, hour(arrive_time))::INT AS peak_hour
FROM located GROUP BY 1, 2"""

APPROX_BUSIEST_ZONES = f"""WITH {STOPS_CTE}
SELECT zone_x, zone_y, count(*) AS num_stops, sum(count(*)) OVER ()::BIGINT AS total_stops
FROM stops WHERE has_fix GROUP BY 1, 2 QUALIFY num_stops * 1000 >= total_stops"""

LONG_STOP_OUTLIERS = f"""WITH {STOPS_CTE},
located AS (SELECT *, (epoch_us(leave_time) - epoch_us(arrive_time))::DOUBLE AS micros FROM stops WHERE has_fix),
peers AS (
    SELECT zone_x, zone_y, type, count(*) AS num_peers,
        quantile_cont(micros, 0.25) AS q1, quantile_cont(micros, 0.75) AS q3
    FROM located GROUP BY ALL HAVING num_peers >= 20)
SELECT leg_id, job_id, work_seconds, (q3 + 3 * (q3 - q1)) / 1e6 AS limit_seconds, num_peers
FROM located JOIN peers USING (zone_x, zone_y, type) WHERE work_seconds > limit_seconds"""

ZONE_FLOWS = f"""WITH {drives_cte()}
SELECT floor(x0 * 100)::BIGINT AS from_x, floor(y0 * 100)::BIGINT AS from_y,
    floor(x1 * 100)::BIGINT AS to_x, floor(y1 * 100)::BIGINT AS to_y,
    count(*) AS num_segments, median(travel_seconds) AS median_seconds, avg(km) AS mean_km
FROM measurable GROUP BY ALL"""
