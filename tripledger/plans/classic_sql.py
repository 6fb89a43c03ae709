"""DuckDB SQL equivalents of the classic reports, using their default parameters."""

from tripledger.plans.shared_sql import (
    MEAN_WORK_SECONDS,
    STOPS_CTE,
    seconds_between_sql,
)

_SEGMENTS_CTE = f"""
hops AS (
    SELECT here.job_id, here.leg, here.leg AS end_leg_id, driver_id,
        here.xcoord - if(here.leg = 1, start_xcoord, prior.xcoord) AS dx,
        here.ycoord - if(here.leg = 1, start_ycoord, prior.ycoord) AS dy,
        {seconds_between_sql("if(here.leg = 1, start_time, prior.leave_time)", "here.arrive_time")} AS travel_seconds
    FROM legs here
    ASOF LEFT JOIN legs prior ON prior.job_id = here.job_id AND prior.leg < here.leg
    JOIN jobs ON jobs.job_id = here.job_id
    UNION ALL
    SELECT job_id, leg, 999, driver_id, end_xcoord - xcoord, end_ycoord - ycoord, {seconds_between_sql("leave_time", "end_time")}
    FROM legs JOIN jobs USING (job_id)),
segments AS (
    SELECT *, sqrt(dx * dx + dy * dy) AS dist, trunc(travel_seconds / 60)::BIGINT / 60 AS hours,
        dist / nullif(hours, 0) AS speed
    FROM hops)"""


def _peak_hours_sql(since: str) -> str:
    return f"""
    SELECT time_bucket(INTERVAL 1 HOUR, arrive_time) AS hour, arrive_time::DATE AS sdate, count(*) AS num_legs
        FROM legs WHERE arrive_time >= '{since}' GROUP BY ALL ORDER BY num_legs DESC, hour LIMIT 5"""


def _jobs_per_day_sql(since: str) -> str:
    return f"""SELECT start_time::DATE AS sdate, count(*) AS jobs_per_day
        FROM jobs WHERE start_time >= '{since}' GROUP BY ALL ORDER BY ALL"""


def _work_time_ranking_sql(direction: str) -> str:
    return f"""WITH {STOPS_CTE},
    means AS (SELECT driver_id, {MEAN_WORK_SECONDS} AS work_seconds FROM driver_stops GROUP BY 1)
        SELECT *, row_number() OVER (ORDER BY work_seconds {direction}, driver_id)::INT AS place
        FROM means QUALIFY place <= 10"""


def _speed_ranking_sql(direction: str) -> str:
    return f"""WITH {_SEGMENTS_CTE}, means AS (SELECT driver_id, avg(speed) AS speed FROM segments GROUP BY 1)
        SELECT *, row_number() OVER (ORDER BY speed {direction}, driver_id)::INT AS place
        FROM means WHERE speed IS NOT NULL QUALIFY place <= 10"""


PEAK_HOURS_7D = _peak_hours_sql("2024-04-24")
PEAK_HOURS_30D = _peak_hours_sql("2024-04-01")
JOBS_PER_DAY_7D = _jobs_per_day_sql("2024-04-24")
JOBS_PER_DAY_30D = _jobs_per_day_sql("2024-04-01")
TOTAL_TRAVEL_HOURS = (
    f"WITH {_SEGMENTS_CTE} SELECT fsum(hours) AS travel_hours FROM segments"
)
AVG_SPEED = f"WITH {_SEGMENTS_CTE} SELECT avg(speed) AS speed FROM segments"
WORK_TIME_BEST10 = _work_time_ranking_sql("ASC")
WORK_TIME_WORST10 = _work_time_ranking_sql("DESC")
SPEED_BEST10 = _speed_ranking_sql("DESC")
SPEED_WORST10 = _speed_ranking_sql("ASC")

SPEEDING_SEGMENTS = f"""WITH {_SEGMENTS_CTE}
SELECT job_id, leg, end_leg_id, driver_id, speed FROM segments WHERE speed > 0.00001"""

TRIP_SEGMENTS_AS_CODED = f"""WITH {_SEGMENTS_CTE}
SELECT job_id, leg, end_leg_id, driver_id, dist, travel_seconds, hours FROM segments"""

PUBLISHED_REPORT_QUERIES = {
    "peak_hours_7d": PEAK_HOURS_7D,
    "jobs_per_day_7d": JOBS_PER_DAY_7D,
    "peak_hours_30d": PEAK_HOURS_30D,
    "jobs_per_day_30d": JOBS_PER_DAY_30D,
    "total_travel_hours": TOTAL_TRAVEL_HOURS,
    "avg_speed": AVG_SPEED,
    "work_time_best10": WORK_TIME_BEST10,
    "work_time_worst10": WORK_TIME_WORST10,
    "speed_best10": SPEED_BEST10,
    "speed_worst10": SPEED_WORST10,
    "speeding_segments": SPEEDING_SEGMENTS,
}

PUBLISH_REPORTS = " UNION ALL ".join(
    f"SELECT '{name}' AS report, DATE '2024-05-01' AS as_of, count(*) AS num_rows FROM ({sql})"
    for name, sql in PUBLISHED_REPORT_QUERIES.items()
)
