"""Shared DuckDB common table expressions (CTEs) for the reference SQL of the reports.

Each ``*_sql`` module reimplements the reports of its sibling module as plain SQL over views named after the
tables. The tests compare the two. The SQL favours obvious correctness over performance, and uses a different
approach from the Spark code wherever possible.
"""


def seconds_between_sql(start: str, end: str) -> str:
    """Return a SQL expression for the fractional seconds between two timestamps."""
    return f"((epoch_us({end}) - epoch_us({start})) / 1e6)"


def best_and_worst_sql(
    table: str, metric: str, best: str, worst: str, per: str = ""
) -> str:
    """Return a query for the ten best and ten worst rows of ``table``; ``best`` and ``worst`` are sort directions."""
    partition = f"PARTITION BY {per}" if per else ""
    return " UNION ALL ".join(
        f"""SELECT *, '{side}' AS side,
            row_number() OVER ({partition} ORDER BY {metric} {direction}, driver_id)::INT AS place
        FROM {table} QUALIFY place <= 10"""
        for side, direction in (("best", best), ("worst", worst))
    )


GREAT_CIRCLE_KM = """2 * 6371 * asin(sqrt(least(1, greatest(0,
    sin(radians(x1 - x0) / 2) ** 2 + cos(radians(x0)) * cos(radians(x1)) * sin(radians(y1 - y0) / 2) ** 2))))"""

MEAN_WORK_SECONDS = (
    "sum(epoch_us(leave_time) - epoch_us(arrive_time))::DOUBLE / count(*) / 1e6"
)

# Defines ``stops`` (all legs) and ``driver_stops`` (legs inner-joined to their job).
STOPS_CTE = f"""
stops AS (
    SELECT *, {seconds_between_sql("arrive_time", "leave_time")} AS work_seconds, NOT (xcoord = 0 AND ycoord = 0) AS has_fix,
        floor(xcoord * 100)::BIGINT AS zone_x, floor(ycoord * 100)::BIGINT AS zone_y
    FROM legs),
driver_stops AS (SELECT * FROM stops JOIN jobs USING (job_id))"""


def drives_cte(jobs_table: str = "jobs", legs_table: str = "legs") -> str:
    """Return CTEs for ``drives``, the segments between consecutive trip points, and their ``measurable`` subset."""
    return f"""
points AS (
    SELECT job_id, 0 AS place, NULL AS reached, start_time AS left_at, start_xcoord AS x, start_ycoord AS y FROM {jobs_table}
    UNION ALL SELECT job_id, leg, arrive_time, leave_time, xcoord, ycoord FROM {legs_table}
    UNION ALL SELECT job_id, 999, end_time, NULL, end_xcoord, end_ycoord FROM {jobs_table}),
point_pairs AS (
    SELECT b.job_id, a.place AS from_place, b.place AS end_leg_id, a.left_at AS depart_time, b.reached AS arrive_time,
        a.x AS x0, a.y AS y0, b.x AS x1, b.y AS y1
    FROM points b ASOF JOIN points a ON a.job_id = b.job_id AND a.place < b.place
    WHERE b.job_id IN (SELECT job_id FROM {legs_table})),
drives AS (
    SELECT *, {seconds_between_sql("depart_time", "arrive_time")} AS travel_seconds,
        sqrt((x1 - x0) ** 2 + (y1 - y0) ** 2) AS dist, {GREAT_CIRCLE_KM} AS km,
        CASE WHEN travel_seconds > 0 THEN dist / (travel_seconds / 3600) END AS speed,
        CASE WHEN travel_seconds > 0 THEN km / (travel_seconds / 3600) END AS kmh,
        NOT (x0 = 0 AND y0 = 0) AND NOT (x1 = 0 AND y1 = 0) AS has_fixes
    FROM point_pairs JOIN {jobs_table} USING (job_id)),
measurable AS (SELECT * FROM drives WHERE travel_seconds > 0 AND has_fixes)"""


def checked_lines_cte(source_query: str) -> str:
    """Return CTEs that validate the lines selected by ``source_query``, which must have a unique ``line_id``.

    Defines ``faults`` (schema violations), ``late_pairs`` (out-of-order timestamps), ``checked`` (every line
    with its validation results and parsed job fields) and ``line_legs`` (its parsed legs).
    """
    return rf"""
texts AS MATERIALIZED (
    -- DuckDB's parser also takes NaN, Infinity and trailing commas; look for those outside of strings.
    SELECT *, CASE WHEN json_valid(line) AND NOT regexp_matches(
        regexp_replace(line, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i)nan|inf|,\s*[\]}}]') THEN line END AS document
    FROM ({source_query})),
written AS MATERIALIZED (
    SELECT line_id, m.key AS member, m.value, m.id, regexp_full_match(m.key, 'leg_[1-9][0-9]*') AS is_leg
    FROM texts, json_each(CASE WHEN json_type(document) = 'OBJECT' THEN document END) m),
top_members AS (SELECT * FROM written QUALIFY id = max(id) OVER (PARTITION BY line_id, member)),
members AS (
    SELECT line_id, '' AS parent, member, value, CASE
        WHEN is_leg THEN 'leg'
        WHEN member IN ('job_id', 'driver_id') THEN 'id'
        WHEN regexp_full_match(member, '(start|end)_(time|state|coordinate)') THEN split_part(member, '_', 2)
    END AS kind
    FROM top_members
    UNION ALL
    SELECT t.line_id, t.member, m.key, m.value, CASE
        WHEN m.key IN ('arrive_time', 'leave_time') THEN 'time' WHEN m.key IN ('type', 'coordinate') THEN m.key END
    FROM top_members t, json_each(CASE WHEN t.is_leg AND json_type(t.value) = 'OBJECT' THEN t.value END) m
    QUALIFY m.id = max(m.id) OVER (PARTITION BY t.line_id, t.member, m.key)),
member_texts AS (
    SELECT *, coalesce(json_type(value), 'NULL') AS json_kind, value ->> '$' AS text,
        regexp_extract(text, '^(\d{{4}}-\d\d-\d\d)(?:(T(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{{1,6}})?)'
            || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$', ['day', 'clock', 'sign', 'hours', 'minutes']) AS piece
    FROM members),
fields AS MATERIALIZED (
    SELECT *, CASE WHEN piece.day >= '0001' THEN try_cast(piece.day || piece.clock AS TIMESTAMP) END AS reading,
        reading - to_minutes(coalesce(
            try_cast(piece.sign || '1' AS INT) * (try_cast(piece.hours AS INT) * 60 + try_cast(piece.minutes AS INT)), 0
        )) AS instant,
        CASE WHEN json_type(value, '$[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (value ->> 0)::DOUBLE END AS x,
        CASE WHEN json_type(value, '$[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT') THEN (value ->> 1)::DOUBLE END AS y
    FROM member_texts),
required AS (
    SELECT line_id, '' AS parent, unnest(['job_id', 'driver_id', 'start_time', 'start_state', 'start_coordinate',
        'end_time', 'end_state', 'end_coordinate', 'leg_1']) AS member
    FROM texts WHERE json_type(document) = 'OBJECT'
    UNION ALL
    SELECT line_id, member, unnest(['arrive_time', 'type', 'leave_time', 'coordinate'])
    FROM fields WHERE kind = 'leg' AND json_kind = 'OBJECT'),
faults AS MATERIALIZED (
    SELECT line_id, parent, member, CASE
            WHEN kind IS NULL THEN 'unexpected'
            WHEN json_kind <> CASE kind WHEN 'leg' THEN 'OBJECT' WHEN 'coordinate' THEN 'ARRAY' ELSE 'VARCHAR' END
                THEN 'type'
            WHEN kind = 'state' AND text NOT IN ('LOADED', 'UNLOADED') THEN 'enum'
            WHEN kind = 'type' AND text NOT IN ('LOAD', 'UNLOAD') THEN 'enum'
            WHEN kind = 'time' AND (reading IS NULL OR piece.clock = '') THEN 'time'
            WHEN kind = 'coordinate' AND (json_array_length(value) <> 2 OR x IS NULL OR y IS NULL) THEN 'coordinate'
        END AS rule,
        rule = 'time' AND reading IS NOT NULL OR rule = 'coordinate' AND json_array_length(value) = 2 AS tolerated
    FROM fields WHERE rule IS NOT NULL
    UNION ALL SELECT *, 'missing', false FROM required ANTI JOIN fields USING (line_id, parent, member)
    UNION ALL SELECT line_id, '', '', 'type', false FROM texts WHERE json_type(document) <> 'OBJECT'),
leg_names AS (
    SELECT line_id, count(DISTINCT member)::INT AS num_legs, count(*) > num_legs AS has_repeat, list(member) AS names
    FROM written WHERE is_leg GROUP BY line_id),
numbering AS (
    SELECT line_id, num_legs, num_legs > 20 AS too_many, has_repeat,
        list_min([k FOR k IN range(1, num_legs + 1) IF NOT list_contains(names, 'leg_' || k)])::INT AS first_missing
    FROM leg_names),
line_jobs AS MATERIALIZED (
    SELECT line_id, any_value(text) FILTER (member = 'job_id' AND json_kind = 'VARCHAR') AS job_id,
        {_pivot_member_sql("driver_id", "text")} AS driver_id,
        {_endpoint_columns_sql("start")}, {_endpoint_columns_sql("end")}
    FROM fields WHERE parent = '' GROUP BY line_id),
line_legs AS MATERIALIZED (
    SELECT line_id, try_cast(parent[5:] AS INT) AS leg, {_pivot_member_sql("type", "text")} AS type,
        {_pivot_member_sql("arrive_time", "reading")} AS arrive_time, {_pivot_member_sql("arrive_time", "instant")} AS arrive_instant,
        {_pivot_member_sql("leave_time", "reading")} AS leave_time, {_pivot_member_sql("leave_time", "instant")} AS leave_instant,
        {_pivot_member_sql("coordinate", "x")} AS xcoord, {_pivot_member_sql("coordinate", "y")} AS ycoord
    FROM fields WHERE parent <> '' GROUP BY line_id, parent),
late_pairs AS MATERIALIZED (
    SELECT * FROM (
        SELECT line_id, 'start_end' AS comparison, 0 AS leg, start_instant AS earlier, end_instant AS later
            FROM line_jobs
        UNION ALL SELECT line_id, 'start_first', 0, start_instant, arrive_instant
            FROM line_jobs JOIN line_legs USING (line_id) WHERE leg = 1
        UNION ALL SELECT a.line_id, 'between', a.leg, a.leave_instant, b.arrive_instant
            FROM line_legs a JOIN line_legs b ON a.line_id = b.line_id AND a.leg = b.leg - 1
        UNION ALL SELECT line_id, 'last_end', leg, leave_instant, end_instant
            FROM line_jobs JOIN line_legs USING (line_id) JOIN numbering USING (line_id) WHERE leg = num_legs)
    WHERE earlier > later),
findings AS (
    SELECT *,
        line_id IN (SELECT line_id FROM faults) AS has_any_fault,
        line_id IN (SELECT line_id FROM faults WHERE NOT tolerated) AS has_grave_fault,
        line_id IN (SELECT line_id FROM faults WHERE rule = 'coordinate') AS has_odd_coordinate,
        line_id IN (SELECT line_id FROM late_pairs) AS has_late_pair,
        line_id IN (SELECT line_id FROM late_pairs WHERE leg <> 1) AS has_checked_late_pair,
        line_id IN (SELECT line_id FROM line_legs WHERE leg = 1 AND type = 'UNLOAD') AS unloads_first
    FROM texts LEFT JOIN line_jobs USING (line_id) LEFT JOIN numbering USING (line_id)),
checked AS MATERIALIZED (
    SELECT *,
        CASE
            WHEN document IS NULL THEN 'syntax'
            WHEN has_grave_fault THEN 'schema'
            WHEN too_many OR first_missing IS NOT NULL THEN 'legs'
            WHEN has_checked_late_pair THEN 'timings'
            WHEN start_state = 'UNLOADED' AND unloads_first THEN 'loading'
        END AS error_type,
        CASE
            WHEN document IS NULL THEN 'syntax'
            WHEN has_any_fault THEN 'schema'
            WHEN too_many OR first_missing IS NOT NULL OR has_repeat THEN 'legs'
            WHEN has_late_pair THEN 'timings'
            WHEN start_state = 'UNLOADED' AND unloads_first THEN 'loading'
        END AS strict_error_type,
        coalesce(error_type, 'loading') = 'loading' AS is_good,
        is_good AND NOT has_odd_coordinate
            AND length(driver_id) <= 255 AND length(job_id || '_' || num_legs) <= 255 AS is_loadable
    FROM findings)"""


def _pivot_member_sql(member: str, column: str) -> str:
    return f"any_value({column}) FILTER (member = '{member}')"


def _endpoint_columns_sql(prefix: str) -> str:
    return f"""{_pivot_member_sql(f"{prefix}_time", "reading")} AS {prefix}_time,
        {_pivot_member_sql(f"{prefix}_time", "instant")} AS {prefix}_instant,
        {_pivot_member_sql(f"{prefix}_state", "text")} AS {prefix}_state,
        {_pivot_member_sql(f"{prefix}_coordinate", "x")} AS {prefix}_xcoord, {_pivot_member_sql(f"{prefix}_coordinate", "y")} AS {prefix}_ycoord"""


JOB_COLUMNS = """job_id, driver_id, start_time, start_state, start_xcoord, start_ycoord,
    end_time, end_state, end_xcoord, end_ycoord"""
LEG_COLUMNS = "job_id || '_' || leg AS leg_id, job_id, leg, arrive_time, leave_time, type, xcoord, ycoord"

CHECKED_INCOMING_CTE = checked_lines_cte(
    "SELECT * FROM incoming_lines WHERE file_name LIKE '%.txt'"
)
CHECKED_GOOD_ARCHIVE_CTE = checked_lines_cte(
    "SELECT row_number() OVER () AS line_id, run_date, line FROM good_archive"
)


def load_cte(order_by: str, eligible: str = "is_loadable") -> str:
    """Return CTEs that deduplicate ``checked`` by job: ``winners``, ``winner_legs``, ``new_jobs`` and ``new_legs``."""
    return f"""
winners AS MATERIALIZED (
    SELECT * FROM checked WHERE {eligible} QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY {order_by}) = 1),
winner_legs AS (SELECT {LEG_COLUMNS} FROM winners JOIN line_legs USING (line_id)),
new_jobs AS (SELECT {JOB_COLUMNS} FROM winners ANTI JOIN jobs USING (job_id)),
new_legs AS (SELECT * FROM winner_legs ANTI JOIN legs USING (job_id))"""


LOAD_INCOMING_CTE = f"{CHECKED_INCOMING_CTE}, {load_cte('file_name, line')}"

# Selects the job ids whose job row, or set of legs, differs between ``winners`` and the stored tables.
DIFFERENCES_CTE = f"""
job_differences AS (SELECT job_id FROM (SELECT {JOB_COLUMNS} FROM winners EXCEPT SELECT * FROM jobs)),
leg_differences AS (
    SELECT job_id FROM (SELECT * FROM winner_legs EXCEPT SELECT * FROM legs)
    UNION SELECT job_id FROM (SELECT * FROM legs EXCEPT SELECT * FROM winner_legs))"""
