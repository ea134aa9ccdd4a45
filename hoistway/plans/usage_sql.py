"""DuckDB SQL implementations of the usage reports."""

from hoistway.plans import shared_sql
from hoistway.plans.shared_sql import (
    DAY,
    NOW,
    round_ratio_half_up,
    truncate_utc,
    to_utc,
)

_EVENTS = "elevator_events JOIN elevators USING (elevator_id)"

DAILY_TRIPS = shared_sql.DAILY_TRIPS

TRIPS_PER_HOUR = f"""
SELECT elevator_id, elevator_name, {truncate_utc("hour")} AS hour_start, count(*) AS trip_count
FROM {_EVENTS} GROUP BY ALL
"""

FLOOR_FREQUENCY = f"SELECT elevator_id, elevator_name, floor_no, count(*) AS visits FROM {_EVENTS} GROUP BY ALL"

EVENTS_BY_SOURCE = f"""
SELECT elevator_id, elevator_name, event_source, count(*) AS event_count FROM {_EVENTS} GROUP BY ALL
"""

FLOOR_BY_HOUR = f"""
SELECT elevator_id, elevator_name, hour({to_utc()})::INT AS hour_of_day, floor_no, count(*) AS occurrences
FROM {_EVENTS} GROUP BY ALL
"""

RECOMMENDED_FLOOR = f"""
SELECT elevator_id, elevator_name, hour_of_day, floor_no AS recommended_floor, occurrences,
       {round_ratio_half_up("100 * occurrences", "total", 1)} AS confidence_pct
FROM (SELECT *, sum(occurrences) OVER (PARTITION BY elevator_id, hour_of_day) AS total FROM ({FLOOR_BY_HOUR}))
QUALIFY row_number() OVER (PARTITION BY elevator_id, hour_of_day ORDER BY occurrences DESC, floor_no) = 1
"""

HOURLY_PATTERN = f"""
SELECT elevator_id, elevator_name, hour({to_utc()})::INT AS hour_of_day, count(*) AS total_events,
       {round_ratio_half_up("count(*)", f"count(DISTINCT {DAY})", 2)} AS avg_trips_per_hour
FROM {_EVENTS} GROUP BY ALL
"""

WEEKDAY_PATTERN = f"""
SELECT elevator_id, elevator_name, dayofweek({to_utc()})::INT AS day_of_week, count(*) AS total_events,
       {round_ratio_half_up("count(*)", f"count(DISTINCT {DAY})", 2)} AS avg_trips_per_day
FROM {_EVENTS} GROUP BY ALL
"""

CURRENT_FLOOR = f"""
SELECT elevator_id, elevator_name, site, floor_no AS current_floor, ts AS last_seen
FROM {_EVENTS}
QUALIFY row_number() OVER (PARTITION BY elevator_id ORDER BY ts DESC) = 1
"""

API_EVENTS = f"""
SELECT elevator_id, elevator_name, site, ts, floor_no, event_source FROM {_EVENTS} WHERE event_source = 'api'
"""

RECENT_ASSESSED_EVENTS = f"""
SELECT elevator_id, ts, floor_no, quality_flag, attrs
FROM elevator_events
WHERE ts >= {NOW} - INTERVAL 24 HOURS AND ts < {NOW} AND quality_flag IN (1, 2)
"""

EVENTS_WITH_ATTRIBUTES = """
SELECT elevator_id, ts, floor_no, CASE WHEN json_valid(attrs) THEN attrs ->> '$.direction' END AS direction
FROM elevator_events WHERE direction = 'up'
"""

SUSPECT_EVENTS = """
SELECT row_number() OVER (ORDER BY ts DESC, elevator_id)::INT AS rank_no,
       elevator_id, ts, floor_no, sensor_id, quality_flag
FROM elevator_events
WHERE quality_flag = 2 AND sensor_id IN (SELECT sensor_id FROM sensors WHERE sensor_type = 'csv_import')
QUALIFY rank_no <= 100
"""
