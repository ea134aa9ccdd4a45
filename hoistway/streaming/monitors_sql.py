"""DuckDB reference SQL for the expected output of the monitoring services once they have caught up."""

from hoistway.plans.alerts_sql import ERROR_WINDOWS, TICKS_WITHIN_HOUR
from hoistway.plans.rollups_sql import FLOOR_ROLLUP_DAILY, FLOOR_ROLLUP_HOURLY
from hoistway.plans.shared_sql import NOW

STREAM_FLOOR_ROLLUP = f"""
SELECT 'hour' AS grain, * FROM ({FLOOR_ROLLUP_HOURLY}) UNION ALL SELECT 'day', * FROM ({FLOOR_ROLLUP_DAILY})
"""

STREAM_LAST_KNOWN_FLOOR = """
SELECT elevator_id, last(floor_no ORDER BY ts) AS current_floor, max(ts) AS last_seen FROM elevator_events GROUP BY ALL
"""

STREAM_ERROR_RATE_WINDOWS = f"""
SELECT elevator_id, tick AS window_end, error_count, error_count > 5 AS breached FROM ({ERROR_WINDOWS})
"""

STREAM_AVAILABILITY_ALERTS = f"""
WITH means AS (
    SELECT elevator_id, tick, favg(availability_pct) AS mean
    FROM (SELECT elevator_id, availability_pct, {TICKS_WITHIN_HOUR} AS tick FROM elevator_availability) GROUP BY ALL
), every_tick AS (
    SELECT elevator_id, unnest(generate_series(min(tick), {NOW}, INTERVAL 10 MINUTES)) AS tick
    FROM means GROUP BY elevator_id
), states AS (
    SELECT elevator_id, tick, coalesce(mean, 100) AS mean_pct,
           CASE WHEN coalesce(mean, 100) >= 95 THEN 'ok'
                WHEN lag(mean) OVER (PARTITION BY elevator_id ORDER BY tick) < 95 THEN 'firing'
                ELSE 'pending' END AS state
    FROM every_tick LEFT JOIN means USING (elevator_id, tick)
)
SELECT elevator_id, tick, lag(state, 1, 'ok') OVER (PARTITION BY elevator_id ORDER BY tick) AS previous_state,
       state, mean_pct
FROM states QUALIFY state <> previous_state
"""
