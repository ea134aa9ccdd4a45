"""DuckDB reference SQL for the expected output of the ingest services once they have caught up."""

from hoistway.plans import loads_sql
from hoistway.plans.loads_sql import (
    WEATHER_ENTRIES,
    dated_items,
    door_entries,
    identifier,
)
from hoistway.plans.shared_sql import SUCCESSFUL_POLLS, FLOOR_RECORDS, json_field

INGEST_FLOOR_POLLS = f"""
SELECT elevator_id, ts, floor_no::SMALLINT AS floor_no, 'api' AS event_source, NULL::BIGINT AS sensor_id,
       '{{}}' AS attrs, 0::SMALLINT AS quality_flag
FROM (SELECT *, fetched_at AS ts FROM ({FLOOR_RECORDS}) JOIN elevators USING (elevator_name))
ANTI JOIN elevator_events USING (elevator_id, ts)
WHERE floor_no BETWEEN 0 AND 100
QUALIFY row_number() OVER (PARTITION BY elevator_id, ts ORDER BY poll_id, list_index) = 1
"""

# One tuple per controller feed: (feed name, source of its existing rows, query for the rows its polls add).
CONTROLLER_ROWS = (
    ("availability", "elevator_availability", loads_sql.LOAD_AVAILABILITY_POLLS),
    ("faults", "elevator_errors", loads_sql.LOAD_FAULT_POLLS),
    ("doors", "elevator_door_stats", loads_sql.LOAD_DOOR_POLLS),
    (
        "counts",
        "elevator_hourly_stats WHERE counts IS NOT NULL",
        loads_sql.LOAD_COUNT_POLLS,
    ),
    (
        "durations",
        "elevator_hourly_stats WHERE durations IS NOT NULL",
        loads_sql.LOAD_DURATION_POLLS,
    ),
)

INGEST_CONTROLLER_FEEDS = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, elevator_id, count(*) FILTER (NOT is_new) AS stored_rows,
           count(*) FILTER (is_new) AS added_rows, max(ts) AS newest_ts
    FROM (SELECT elevator_id, ts, false AS is_new FROM {stored} UNION ALL SELECT elevator_id, ts, true FROM ({added}))
    GROUP BY elevator_id
    """ for feed, stored, added in CONTROLLER_ROWS)

_DEDUPLICATED_HOURLY_FORECASTS = f"""
WITH hours AS (
    SELECT *, {json_field("entry", "forecast1.start", "BIGINT")} AS start_ms,
           coalesce({json_field("entry", "forecast1.timeStep", "BIGINT")}, 3600000) AS step_ms,
           unnest(range(json_array_length(entry, '$.forecast1.temperature')::BIGINT)) AS i
    FROM ({WEATHER_ENTRIES})
), winners AS (
    SELECT station_id, timezone('UTC', epoch_ms(start_ms + i * step_ms)) AS ts,
           TRY_CAST(json_extract_string(entry, '/forecast1/temperature/' || i) AS DOUBLE) / 10 AS temperature,
           TRY_CAST(json_extract_string(entry, '/forecast1/precipitationTotal/' || i) AS DOUBLE) / 10 AS precipitation,
           poll_id
    FROM hours WHERE start_ms IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY fetched_at DESC, poll_id DESC) = 1
)
SELECT * FROM winners UNION ALL SELECT *, NULL FROM weather_hourly ANTI JOIN winners USING (station_id, ts)
"""

STREAM_WEATHER_HOURLY = (
    f"SELECT * EXCLUDE (poll_id) FROM ({_DEDUPLICATED_HOURLY_FORECASTS})"
)

STREAM_WEATHER_SERVICE = f"""
SELECT 'day' AS grain, * FROM ({loads_sql.DAYS_WITH_WINNING_POLL})
UNION ALL BY NAME
SELECT 'hour' AS grain, * RENAME (temperature AS temperature_avg) FROM ({_DEDUPLICATED_HOURLY_FORECASTS})
"""

STREAM_DEDUPE_READINGS = f"""
SELECT feed, source_name, ts, coalesce({identifier("id")}, '') AS item
FROM ({dated_items(SUCCESSFUL_POLLS, "faults", "date")})
UNION SELECT feed, source_name, ts, door FROM ({door_entries(SUCCESSFUL_POLLS)})
UNION SELECT feed, source_name, ts, '' FROM ({dated_items(SUCCESSFUL_POLLS, "counts")})
UNION SELECT feed, source_name, ts, '' FROM ({dated_items(SUCCESSFUL_POLLS, "durations")})
"""
