"""DuckDB SQL implementations of the weather reports."""

from hoistway.plans.shared_sql import (
    DAILY_TRIPS,
    DAY,
    KNOWN_DOOR,
    KNOWN_WEATHER,
    STATION_DAYS,
    to_berlin_time,
    round_ratio_half_up,
)

_STATIONS = "(SELECT elevator_id, station_id FROM elevators)"
_TRIPS_WITH_OBSERVATIONS = f"({DAILY_TRIPS}) JOIN {_STATIONS} USING (elevator_id) JOIN ({STATION_DAYS}) USING (station_id, day)"


def _weather_overlay_sql(
    agg_exprs: str, fact_table: str, condition: str = "true"
) -> str:
    return f"""
    SELECT * FROM (
        SELECT station_id, {DAY} AS day, {agg_exprs}
        FROM {fact_table} JOIN elevators USING (elevator_id)
        WHERE station_id IS NOT NULL AND {condition}
        GROUP BY ALL
    ) FULL JOIN ({STATION_DAYS}) USING (station_id, day)
    """


WEATHER_SERIES = STATION_DAYS

WEATHER_COVERAGE = f"""
SELECT station_id, min({DAY}) AS first_day, max({DAY}) AS last_day, count(*) AS row_count
FROM weather_observations GROUP BY ALL
"""

WEATHER_CLIMATOLOGY = f"""
SELECT station_id, dayofyear({DAY})::INT AS day_of_year,
       round(avg(temperature_avg), 6) AS temperature_avg, round(avg(precipitation), 6) AS precipitation
FROM weather_observations GROUP BY ALL
"""

BLEND_WEATHER = f"""
WITH known AS ({KNOWN_WEATHER}),
normals AS ({WEATHER_CLIMATOLOGY}),
gaps AS (
    SELECT station_id, DATE '2025-04-04' + unnest(range(14))::INT AS day FROM normals
    EXCEPT SELECT station_id, day FROM known
)
SELECT station_id, day, round(temperature_avg, 6) AS temperature_avg, round(precipitation, 6) AS precipitation, origin
FROM known
UNION ALL
SELECT station_id, day, temperature_avg, precipitation, 'climate'
FROM gaps JOIN normals USING (station_id)
QUALIFY row_number() OVER (PARTITION BY station_id, day ORDER BY day_of_year <> dayofyear(day), day_of_year) = 1
"""

TRIPS_WITH_WEATHER = f"""
SELECT elevator_id, elevator_name, day, trips AS trip_count,
       temperature_min, temperature_max, temperature_avg, precipitation, wind_speed, sunshine_min
FROM ({DAILY_TRIPS}) JOIN {_STATIONS} USING (elevator_id)
LEFT JOIN (SELECT *, {DAY} AS day FROM weather_observations) USING (station_id, day)
QUALIFY row_number() OVER (PARTITION BY elevator_id, day ORDER BY ts DESC) = 1
"""

WEATHER_CORRELATION = f"""
SELECT elevator_id, elevator_name,
       round(nullif(corr(trips, temperature_avg), 'NaN'), 3) AS corr_temperature,
       round(nullif(corr(trips, precipitation), 'NaN'), 3) AS corr_precipitation,
       count(*) AS sample_days
FROM {_TRIPS_WITH_OBSERVATIONS} GROUP BY ALL HAVING count(*) >= 10
"""

TRIPS_BY_TEMPERATURE = f"""
SELECT elevator_id, elevator_name, least(7, greatest(1, floor(temperature_avg / 5) + 2))::INT AS temp_band,
       {round_ratio_half_up("sum(trips)", "count(*)", 1)} AS avg_trips_per_day, count(*) AS sample_days
FROM {_TRIPS_WITH_OBSERVATIONS} WHERE temperature_avg IS NOT NULL GROUP BY ALL
"""

TRIPS_BY_PRECIPITATION = f"""
SELECT elevator_id, elevator_name,
       CASE WHEN precipitation = 0 THEN 1 WHEN precipitation < 1 THEN 2 WHEN precipitation < 5 THEN 3
            WHEN precipitation < 20 THEN 4 ELSE 5 END AS rain_band,
       {round_ratio_half_up("sum(trips)", "count(*)", 1)} AS avg_trips_per_day, count(*) AS sample_days
FROM {_TRIPS_WITH_OBSERVATIONS} WHERE precipitation IS NOT NULL GROUP BY ALL
"""

REVERSALS_BY_TEMPERATURE = f"""
SELECT least(5, greatest(1, floor(temperature_avg / 10) + 2))::INT AS temp_band,
       {round_ratio_half_up("sum(reversing_count)", "count(reversing_count)", 2)} AS avg_reversals, count(*) AS data_points
FROM elevator_door_stats d JOIN elevators e USING (elevator_id)
JOIN weather_observations w ON w.station_id = e.station_id AND {to_berlin_time("w.ts")}::DATE = {to_berlin_time("d.ts")}::DATE
WHERE {KNOWN_DOOR} AND temperature_avg IS NOT NULL
GROUP BY ALL
"""

DOOR_WEATHER_OVERLAY = _weather_overlay_sql(
    "sum(reversing_count)::BIGINT AS reversals, avg(avg_opening_ms) AS opening_ms",
    "elevator_door_stats",
    KNOWN_DOOR,
)

ERROR_WEATHER_OVERLAY = _weather_overlay_sql(
    "count(*) AS error_count", "elevator_errors", "event_type = 'ERROR'"
)

DRIVE_WEATHER_OVERLAY = _weather_overlay_sql(
    "sum(counts.motor_start_up::BIGINT + counts.motor_start_down)::BIGINT AS motor_starts, "
    "avg(durations.idle_ms) AS idle_ms",
    "elevator_hourly_stats",
)
