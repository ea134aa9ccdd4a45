"""DuckDB reference queries for anomaly scores and alert rules."""

from hoistway.plans.shared_sql import (
    DAY,
    NOW,
    to_berlin_time,
    round_ratio_half_up,
    to_utc,
)

_TICKS = f"""
(SELECT unnest(generate_series(TIMESTAMPTZ '2024-02-26 00:00:00+00', {NOW}, INTERVAL 10 MINUTES)) AS tick)
"""

# The first evaluation tick after a row's timestamp, and the six ticks whose one-hour lookback window contains it.
NEXT_TICK = f"timezone('UTC', time_bucket(INTERVAL 10 MINUTES, {to_utc()}) + INTERVAL 10 MINUTES)"
TICKS_WITHIN_HOUR = f"{NEXT_TICK} + unnest(range(6)) * INTERVAL 10 MINUTES"


def trip_scores_sql(condition: str) -> str:
    return f"""
    WITH days AS (
        SELECT elevator_id, elevator_name, {DAY} AS day, count(*) AS trips
        FROM elevator_events JOIN elevators USING (elevator_id) WHERE {condition} GROUP BY ALL
    ), scored AS (
        SELECT *, count(*) OVER w AS n, sum(trips) OVER w AS total, stddev_samp(trips) OVER w AS deviation,
               coalesce((trips - avg(trips) OVER w) / nullif(stddev_samp(trips) OVER w, 0), 0)::DECIMAL(18, 11) AS z
        FROM days WINDOW w AS (PARTITION BY elevator_id, dayofweek(day))
    )
    SELECT elevator_id, elevator_name, day, trips, {round_ratio_half_up("total", "n", 1)} AS expected_trips,
           round(z, 2)::DOUBLE AS z_score,
           CASE WHEN abs(z) > 2 THEN 'Ausreißer' WHEN abs(z) > 1.5 THEN 'Auffällig' ELSE 'Normal' END AS anomaly_status,
           n >= 3 AND deviation > 0 AS is_sound
    FROM scored
    """


def _alert_states_sql(
    metric_query: str, breach_condition: str, pending_ticks: int, severity: str
) -> str:
    return f"""
    SELECT *, {breach_condition} AS breached,
           CASE WHEN NOT ({breach_condition}) THEN 'ok'
                WHEN count(*) FILTER ({breach_condition}) OVER (ORDER BY tick ROWS {pending_ticks} PRECEDING) > {pending_ticks}
                THEN 'firing' ELSE 'pending' END AS state,
           '{severity}' AS severity
    FROM ({metric_query})
    """


def _sliding_windows_sql(aggregations: str, fact_table: str, hours: int) -> str:
    return f"""
    SELECT tick, {aggregations}
    FROM {_TICKS} LEFT JOIN (
        SELECT *, {NEXT_TICK} + to_minutes(unnest(range(0, {hours * 60}, 10))) AS tick FROM {fact_table}
    ) USING (tick)
    GROUP BY tick
    """


TRIP_SCORES_ALL_DAYS = f"SELECT * EXCLUDE (is_sound) FROM ({trip_scores_sql('true')})"

TRIP_ANOMALIES = f"{TRIP_SCORES_ALL_DAYS} WHERE is_sound"

_ALERTS = f"""
SELECT elevator_name, day AS check_day, {NOW} AS triggered_at,
       if(abs(z_score) >= 2, 'KRITISCH', 'WARNUNG') AS severity, z_score, trips, expected_trips AS expected,
       printf('%s made %d trips on %s where %.1f were expected (z-score %+.2f)',
              elevator_name, trips, day::VARCHAR, expected_trips, z_score) AS message
FROM ({trip_scores_sql(f"ts < {NOW}")}) WHERE is_sound AND anomaly_status <> 'Normal'
"""

ANOMALY_ALERT_RUN = f"SELECT * FROM ({_ALERTS}) WHERE check_day >= DATE '2025-04-03'"

ALERT_TOTALS = f"""
SELECT elevator_name, severity, count(*) AS alert_count, max(check_day) AS last_day FROM ({_ALERTS}) GROUP BY ALL
"""

ALERT_NO_DATA = _alert_states_sql(
    _sliding_windows_sql("count(ts) AS event_count", "elevator_events", 6),
    "event_count < 1",
    1,
    "warning",
)

ALERT_ERROR_RATE = _alert_states_sql(
    _sliding_windows_sql(
        "count(*) FILTER (event_type = 'ERROR') AS error_count", "elevator_errors", 1
    ),
    "error_count > 5",
    1,
    "critical",
)

ALERT_LOW_AVAILABILITY = _alert_states_sql(
    _sliding_windows_sql(
        "count(availability_pct) AS readings, coalesce(favg(availability_pct), 100) AS mean_pct",
        "elevator_availability",
        1,
    ),
    "mean_pct < 95",
    1,
    "critical",
)

_TRIP_DEVIATIONS = f"""
WITH slots AS (SELECT {NEXT_TICK} - INTERVAL 10 MINUTES AS slot, count(*) AS n FROM elevator_events GROUP BY ALL),
today AS (
    SELECT tick, sum(n) AS n
    FROM {_TICKS} JOIN slots ON {to_berlin_time("slot")}::DATE = {to_berlin_time("tick")}::DATE AND slot < tick GROUP BY tick
), weekdays AS (
    SELECT tick, tick - INTERVAL 672 HOURS AS since, {to_utc("tick")}::DATE - unnest([0, 7, 14, 21, 28]) AS day
    FROM {_TICKS}
), norms AS (
    SELECT tick, sum(n) AS total, count(DISTINCT day) AS days
    FROM weekdays JOIN slots ON {to_utc("slot")}::DATE = day AND slot >= since AND slot < tick GROUP BY tick
)
SELECT tick, coalesce(n, 0)::BIGINT AS trips_today, coalesce(total / days, 1) AS baseline,
       100 * abs(trips_today - baseline) / baseline AS deviation_pct
FROM {_TICKS} LEFT JOIN today USING (tick) LEFT JOIN norms USING (tick)
"""

ALERT_TRIP_DEVIATION = _alert_states_sql(
    _TRIP_DEVIATIONS, "round(deviation_pct, 10) > 50", 2, "info"
)

LOG_RULE_STATES = " UNION ALL ".join(
    f"""
    SELECT '{rule_name}' AS rule_name, tick, {metric_column}::DOUBLE AS reading, state, severity,
           state = 'firing' AS is_alerting, NULL::VARCHAR AS error
    FROM ({states_query}) WHERE tick >= {NOW} - INTERVAL 24 HOURS
    """
    for rule_name, metric_column, states_query in (
        ("no_data", "event_count", ALERT_NO_DATA),
        ("trip_deviation", "deviation_pct", ALERT_TRIP_DEVIATION),
        ("error_rate", "error_count", ALERT_ERROR_RATE),
        ("low_availability", "mean_pct", ALERT_LOW_AVAILABILITY),
    )
)

ERROR_WINDOWS = f"""
SELECT elevator_id, tick, count(*) AS error_count
FROM (SELECT elevator_id, {TICKS_WITHIN_HOUR} AS tick FROM elevator_errors WHERE event_type = 'ERROR')
GROUP BY ALL
"""

LIFT_ERROR_ALERT_EPISODES = f"""
WITH starts AS (
    SELECT *, lag(tick) OVER (PARTITION BY elevator_id ORDER BY tick)
              IS DISTINCT FROM tick - INTERVAL 10 MINUTES AS opens
    FROM ({ERROR_WINDOWS}) WHERE error_count > 5
)
SELECT elevator_id, min(tick) AS pending_at, list(tick ORDER BY tick)[2] AS fired_at,
       max(tick) + INTERVAL 10 MINUTES AS resolved_at, max(error_count) AS peak_errors
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY elevator_id ORDER BY tick) AS episode FROM starts)
GROUP BY elevator_id, episode
"""

LIFT_SILENCE_EPISODES = f"""
WITH gaps AS (
    SELECT elevator_id, ts AS last_seen, {NEXT_TICK} + INTERVAL 24 HOURS AS pending_at,
           lead({NEXT_TICK}, 1, {NOW} + INTERVAL 10 MINUTES) OVER (PARTITION BY elevator_id ORDER BY ts) AS heard_at
    FROM elevator_events WHERE ts < {NOW}
    UNION ALL
    SELECT elevator_id, NULL, TIMESTAMPTZ '2024-02-27 00:10:00+00', {NOW} + INTERVAL 10 MINUTES
    FROM elevators ANTI JOIN (FROM elevator_events WHERE ts < {NOW}) USING (elevator_id)
)
SELECT elevator_id, last_seen, pending_at, nullif(pending_at + INTERVAL 10 MINUTES, heard_at) AS fired_at,
       if(heard_at <= {NOW}, heard_at, NULL) AS resolved_at
FROM gaps WHERE pending_at < heard_at
"""
