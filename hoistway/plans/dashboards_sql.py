"""DuckDB reference queries for the dashboard tables."""

from hoistway.plans.shared_sql import (
    DAY,
    KNOWN_DOOR,
    NOW,
    to_berlin_time,
    round_ratio_half_up,
    truncate_utc,
)

_DOORS = f"elevator_door_stats JOIN elevators USING (elevator_id) WHERE {KNOWN_DOOR}"
_FAULTS = "elevator_errors JOIN elevators USING (elevator_id)"
_STATS = "elevator_hourly_stats JOIN elevators USING (elevator_id)"
_MOTOR_STARTS = "sum(counts.motor_start_up::BIGINT + counts.motor_start_down)::BIGINT"


def _threshold_status_sql(value: str, warning: int, critical: int) -> str:
    return f"""CASE WHEN {value} >= {critical} THEN 'critical' WHEN {value} >= {warning} THEN 'warning'
                    WHEN {value} IS NOT NULL THEN 'ok' END"""


def _last_hours_predicate(hours: int) -> str:
    return f"ts BETWEEN {NOW} - INTERVAL {hours} HOURS AND {NOW}"


DOOR_DASHBOARD_TILES = f"""
WITH recent AS (
    SELECT *, {to_berlin_time()}::DATE = {to_berlin_time(NOW)}::DATE AS today
    FROM elevator_door_stats WHERE {KNOWN_DOOR} AND {_last_hours_predicate(168)}
), figures AS (
    SELECT elevator_id, elevator_name,
           coalesce(sum(reversing_count) FILTER (today), 0)::BIGINT AS reversals_today,
           coalesce(sum(photocell_activations) FILTER (today), 0)::BIGINT AS photocell_today,
           {round_ratio_half_up("sum(avg_opening_ms)", "count(avg_opening_ms)", 0)}::BIGINT AS opening_ms,
           {round_ratio_half_up("sum(avg_closing_ms)", "count(avg_closing_ms)", 0)}::BIGINT AS closing_ms
    FROM elevators LEFT JOIN recent USING (elevator_id) GROUP BY ALL
)
SELECT *, {_threshold_status_sql("reversals_today", 10, 30)} AS reversals_band, {_threshold_status_sql("photocell_today", 50, 200)} AS photocell_band,
       {_threshold_status_sql("opening_ms", 3000, 5000)} AS opening_band, {_threshold_status_sql("closing_ms", 3000, 5000)} AS closing_band
FROM figures
"""

DOOR_TIME_SERIES = f"""
SELECT elevator_id, elevator_name, ts, avg(avg_opening_ms) AS opening_ms, avg(avg_closing_ms) AS closing_ms
FROM {_DOORS} GROUP BY ALL
"""

DOOR_ACTIVITY_HOURLY = f"""
SELECT *, (sum(reversals) OVER lift)::BIGINT AS total_reversals, (sum(cycles) OVER lift)::BIGINT AS total_cycles
FROM (
    SELECT elevator_id, elevator_name, {truncate_utc("hour")} AS hour_start,
           sum(reversing_count)::BIGINT AS reversals, sum(cycles_count)::BIGINT AS cycles
    FROM {_DOORS} GROUP BY ALL
)
WINDOW lift AS (PARTITION BY elevator_id)
"""

DOOR_DAILY = f"""
SELECT {DAY} AS day, sum(reversing_count)::BIGINT AS reversals, avg(avg_opening_ms) AS opening_ms
FROM {_DOORS} GROUP BY ALL
"""

REVERSALS_BY_FLOOR = f"""
SELECT elevator_id, elevator_name, coalesce(floor_no::VARCHAR, '?') AS floor_label,
       sum(reversing_count)::BIGINT AS reversals
FROM {_DOORS} GROUP BY ALL
"""

FAULT_DASHBOARD_TILES = f"""
WITH recent AS (SELECT *, event_type = 'ERROR' AS is_error FROM elevator_errors WHERE {_last_hours_predicate(168)}),
leaders AS (
    SELECT elevator_id, category AS top_category FROM recent WHERE is_error GROUP BY elevator_id, category
    QUALIFY row_number() OVER (PARTITION BY elevator_id ORDER BY count(*) DESC, category NULLS LAST) = 1
), figures AS (
    SELECT elevator_id, elevator_name, count(*) FILTER (is_error AND {_last_hours_predicate(24)}) AS errors_24h,
           count(*) FILTER (is_error) AS errors_7d, count(*) FILTER (category = 'SAFETY_CIRCUIT') AS safety_7d
    FROM elevators LEFT JOIN recent USING (elevator_id) GROUP BY ALL
)
SELECT *, {_threshold_status_sql("errors_24h", 5, 20)} AS errors_24h_band, {_threshold_status_sql("errors_7d", 20, 80)} AS errors_7d_band,
       {_threshold_status_sql("safety_7d", 1, 5)} AS safety_band
FROM figures LEFT JOIN leaders USING (elevator_id)
"""

FAULTS_BY_CATEGORY = f"""
SELECT *, error_count > 0 AND row_number() OVER (ORDER BY error_count DESC, category NULLS LAST) = 1 AS is_top
FROM (
    SELECT category, count(*) AS message_count, count(*) FILTER (event_type = 'ERROR') AS error_count
    FROM {_FAULTS} GROUP BY ALL
)
"""

FAULTS_HOURLY_BY_CATEGORY = f"""
SELECT {truncate_utc("hour")} AS hour_start,
       CASE WHEN category IN ('DOOR', 'DRIVE', 'SAFETY_CIRCUIT') THEN category ELSE 'SONSTIGE' END AS category_group,
       count(*) AS message_count
FROM {_FAULTS} WHERE category IS NOT NULL GROUP BY ALL
"""

FAULTS_BY_HOUR_OF_DAY = f"""
SELECT strftime({to_berlin_time()}, '%H:00') AS hour_label,
       count(*) FILTER (category = 'DOOR') AS door_count, count(*) FILTER (category = 'DRIVE') AS drive_count,
       count(*) FILTER (category = 'SAFETY_CIRCUIT') AS safety_count,
       count(*) FILTER (category NOT IN ('DOOR', 'DRIVE', 'SAFETY_CIRCUIT')) AS other_count
FROM {_FAULTS} GROUP BY ALL
"""

FAULTS_BY_FLOOR = f"""
SELECT coalesce(floor_no::VARCHAR, '?') AS floor_label,
       count(*) FILTER (category = 'DOOR') AS door_count, count(*) FILTER (category = 'DRIVE') AS drive_count,
       count(*) FILTER (category NOT IN ('DOOR', 'DRIVE')) AS other_count
FROM {_FAULTS} GROUP BY ALL
"""

ERRORS_DAILY = f"SELECT {DAY} AS day, count(*) AS error_count FROM {_FAULTS} WHERE event_type = 'ERROR' GROUP BY ALL"

RECENT_FAULTS = f"""
SELECT row_number() OVER (ORDER BY ts DESC, elevator_name, event_type NULLS LAST, category NULLS LAST,
                          floor_no NULLS LAST, e4_id NULLS LAST)::INT AS rank_no,
       ts, strftime({to_berlin_time()}, '%d.%m. %H:%M:%S') AS local_time, elevator_name, event_type, category, floor_no, e4_id
FROM {_FAULTS} QUALIFY rank_no <= 200
"""

MAINTENANCE_DASHBOARD_TILES = f"""
WITH readings AS (
    SELECT elevator_id, count(*) AS n,
           {round_ratio_half_up("sum((availability_pct * 1e6)::BIGINT)", "(count(*) * 1000000)", 1)} AS mean_pct,
           min(availability_pct) AS min_pct, last(availability_pct ORDER BY ts, availability_pct) AS last_pct
    FROM elevator_availability WHERE {_last_hours_predicate(720)} AND availability_pct IS NOT NULL GROUP BY ALL
), distances AS (
    SELECT elevator_id, sum(counts.total_distance_mm) / 1000 AS distance_m
    FROM elevator_hourly_stats WHERE {_last_hours_predicate(720)} GROUP BY ALL
)
SELECT elevator_id, elevator_name, coalesce(n, 0) AS readings, mean_pct, min_pct, last_pct,
       CASE WHEN mean_pct < 90 THEN 'critical' WHEN mean_pct < 98 THEN 'warning'
            WHEN mean_pct >= 98 THEN 'ok' END AS availability_band,
       distance_m
FROM elevators LEFT JOIN readings USING (elevator_id) LEFT JOIN distances USING (elevator_id)
"""

CURRENT_STATUS = f"""
SELECT elevator_id, elevator_name, ts, round(a.availability_pct::DECIMAL(20, 8), 1)::DOUBLE AS availability_pct,
       operating_category, CASE WHEN is_online THEN 'Online' ELSE 'Offline' END AS connection_state,
       strftime({to_berlin_time()}, '%d.%m. %H:%M') AS last_check
FROM elevator_availability a JOIN elevators USING (elevator_id)
QUALIFY row_number() OVER (PARTITION BY elevator_id ORDER BY ts DESC, a.availability_pct DESC NULLS LAST,
                           operating_category NULLS LAST, is_online DESC NULLS LAST) = 1
"""

AVAILABILITY_SERIES = """
SELECT elevator_id, elevator_name, ts, availability_pct,
       avg(availability_pct) OVER lift AS lift_mean_pct, min(availability_pct) OVER lift AS lift_min_pct
FROM elevator_availability JOIN elevators USING (elevator_id)
WINDOW lift AS (PARTITION BY elevator_id)
"""

MAINTENANCE_SERIES = f"""
SELECT elevator_id, elevator_name, ts,
       unnest(['motor_start_up', 'motor_start_down', 'car_calls', 'landing_calls', 'distance_m']) AS metric,
       unnest([counts.motor_start_up, counts.motor_start_down, counts.car_calls, counts.landing_calls,
               counts.total_distance_mm / 1000]) AS reading
FROM {_STATS} WHERE counts IS NOT NULL
UNION ALL
SELECT elevator_id, elevator_name, ts, unnest(['drive_ms', 'idle_ms', 'loading_ms']),
       unnest([durations.drive_ms, durations.idle_ms, durations.loading_ms])
FROM {_STATS} WHERE durations IS NOT NULL
"""

MAINTENANCE_SERIES_SUMMARY = f"""
SELECT elevator_id, elevator_name, metric, count(*) AS readings, sum(reading) AS total, avg(reading) AS mean,
       min(reading) AS minimum, last(reading ORDER BY ts) AS newest
FROM ({MAINTENANCE_SERIES}) WHERE reading IS NOT NULL GROUP BY ALL
"""

DRIVES_DAILY = f"""
SELECT {DAY} AS day, {_MOTOR_STARTS} AS motor_starts, avg(durations.idle_ms) AS idle_ms FROM {_STATS} GROUP BY ALL
"""

LIFT_DAILY_SCORECARD = f"""
SELECT elevator_id, elevator_name, day, coalesce(n_trips, 0) AS trips, coalesce(n_errors, 0) AS errors,
       reversals, door_cycles, motor_starts, availability_pct
FROM (SELECT elevator_id, {DAY} AS day, count(*) AS n_trips FROM elevator_events GROUP BY ALL)
FULL JOIN (
    SELECT elevator_id, {DAY} AS day, count(*) FILTER (event_type = 'ERROR') AS n_errors
    FROM elevator_errors GROUP BY ALL
) USING (elevator_id, day)
FULL JOIN (
    SELECT elevator_id, {DAY} AS day, (sum(reversing_count) FILTER ({KNOWN_DOOR}))::BIGINT AS reversals,
           (sum(cycles_count) FILTER ({KNOWN_DOOR}))::BIGINT AS door_cycles
    FROM elevator_door_stats GROUP BY ALL
) USING (elevator_id, day)
FULL JOIN (
    SELECT elevator_id, {DAY} AS day, {_MOTOR_STARTS} AS motor_starts FROM elevator_hourly_stats GROUP BY ALL
) USING (elevator_id, day)
FULL JOIN (
    SELECT elevator_id, {DAY} AS day, avg(availability_pct) AS availability_pct FROM elevator_availability GROUP BY ALL
) USING (elevator_id, day)
JOIN elevators USING (elevator_id)
"""
