"""DuckDB reference SQL for the volume reports, using their default parameters."""

PEAK_HOUR_OF_DAY = """
WITH counts AS (
    SELECT 7 AS days, hour(arrive_time)::INT AS hour_of_day, count(*) AS num_legs
    FROM legs WHERE arrive_time >= '2024-04-24' GROUP BY ALL
    UNION ALL SELECT 30, hour(arrive_time)::INT, count(*) FROM legs WHERE arrive_time >= '2024-04-01' GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY days ORDER BY num_legs DESC, hour_of_day)::INT AS place,
    num_legs / sum(num_legs) OVER (PARTITION BY days) AS share
FROM counts QUALIFY place <= 5"""

JOB_TREND = """
WITH calendar AS (
    SELECT unnest(generate_series(min(start_time)::DATE, max(start_time)::DATE, INTERVAL 1 DAY))::DATE AS sdate
    FROM jobs),
daily AS (SELECT sdate, count(job_id) AS num_jobs FROM calendar LEFT JOIN jobs ON start_time::DATE = sdate GROUP BY 1),
totals AS (
    SELECT *, sum(num_jobs) OVER (ORDER BY sdate ROWS 6 PRECEDING)::BIGINT AS jobs_7d,
        sum(num_jobs) OVER (ORDER BY sdate ROWS 29 PRECEDING)::BIGINT AS jobs_30d
    FROM daily)
SELECT *, jobs_7d / nullif(lag(jobs_7d, 7) OVER (ORDER BY sdate), 0) AS week_change FROM totals"""

JOBS_IN_PROGRESS_BY_HOUR = """
WITH job_hours AS (
    SELECT start_time, end_time, unnest(range(date_trunc('hour', start_time), end_time, INTERVAL 1 HOUR)) AS hour
    FROM jobs WHERE end_time > start_time),
moments AS (SELECT DISTINCT hour, greatest(hour, start_time) AS moment FROM job_hours),
levels AS (
    SELECT hour, count(*) AS num_jobs, count(*) FILTER (start_time <= moment AND moment < end_time) AS running
    FROM moments JOIN job_hours USING (hour) GROUP BY hour, moment)
SELECT hour, num_jobs, max(running) AS peak_jobs FROM levels GROUP BY ALL"""
