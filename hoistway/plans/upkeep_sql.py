"""Corrections, backfills, audits and retention in DuckDB SQL."""

from hoistway.plans.shared_sql import CSV_SENSORS, NOW, EFFECTIVE_CORRECTIONS, to_utc

APPLY_CORRECTIONS = f"""
SELECT elevator_id, ts, coalesce(new_floor, e.floor_no) AS floor_no, event_source, sensor_id, attrs,
       if(new_floor IS NULL, e.quality_flag, 1)::SMALLINT AS quality_flag, correction_id,
       if(new_floor IS NULL, NULL, e.floor_no) AS previous_floor
FROM elevator_events e LEFT JOIN ({EFFECTIVE_CORRECTIONS}) USING (elevator_id, ts)
"""

IGNORED_CORRECTIONS = f"""
SELECT correction_id, c.elevator_id, original_time AS ts, new_floor,
       CASE WHEN new_floor NOT BETWEEN 0 AND 100 THEN 'floor_range' WHEN e.ts IS NULL THEN 'no_event'
            WHEN correction_id NOT IN (SELECT correction_id FROM ({EFFECTIVE_CORRECTIONS})) THEN 'superseded'
       END AS outcome
FROM elevator_corrections c LEFT JOIN elevator_events e ON e.elevator_id = c.elevator_id AND e.ts = original_time
WHERE new_floor NOT BETWEEN 0 AND 100 OR e.ts IS NULL
   OR correction_id NOT IN (SELECT correction_id FROM ({EFFECTIVE_CORRECTIONS}))
"""

BACKFILL_SENSOR_IDS = f"""
SELECT e.elevator_id, ts, floor_no, event_source, coalesce(e.sensor_id, csv_sensor_id) AS sensor_id, attrs,
       quality_flag, csv_sensor_id IS NOT NULL AS backfilled
FROM elevator_events e LEFT JOIN ({CSV_SENSORS}) s
  ON s.elevator_id = if(event_source = 'csv' AND e.sensor_id IS NULL, e.elevator_id, NULL)
"""

_UNKNOWN_LIFT = "elevator_id NOT IN (SELECT elevator_id FROM elevators)"

# Maps (table, ID column, timestamp column) to the violation predicate for each rule.
_VIOLATION_PREDICATES = {
    ("elevator_events", "elevator_id", "ts"): {
        "floor_range": "floor_no NOT BETWEEN 0 AND 100",
        "flag_range": "quality_flag NOT BETWEEN 0 AND 3",
        "source_valid": "event_source NOT IN ('csv', 'api', 'manual', 'correction')",
        "lift_known": _UNKNOWN_LIFT,
        "sensor_known": "sensor_id IS NOT NULL AND sensor_id NOT IN (SELECT sensor_id FROM sensors)",
    },
    ("sensors", "sensor_id", "registered_at"): {
        "type_valid": "sensor_type NOT IN ('csv_import', 'rest_api', 'mqtt', 'modbus', 'manual')",
        "lift_known": _UNKNOWN_LIFT,
    },
    ("weather_observations", "station_id", "ts"): {
        "temp_range": "temperature_avg NOT BETWEEN -50 AND 60"
    },
}

AUDIT_CONSTRAINTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, {id_col}::VARCHAR AS row_id, {ts_col} AS ts, '{rule}' AS rule_name "
    f"FROM {table} WHERE {predicate}"
    for (table, id_col, ts_col), rules in _VIOLATION_PREDICATES.items()
    for rule, predicate in rules.items()
)

CONSTRAINT_VIOLATION_COUNTS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{rule}' AS rule_name, count(*) AS violations FROM {table} WHERE {predicate}"
    for (table, _, _), rules in _VIOLATION_PREDICATES.items()
    for rule, predicate in rules.items()
)

APPLY_RETENTION = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, chunk_start, count(*) AS row_count,
           {to_utc("chunk_start")} + INTERVAL {days} DAYS <= {to_utc(NOW)} - INTERVAL {retention} AS dropped
    FROM (SELECT to_timestamp(floor(epoch(ts) / {days * 86400}) * {days * 86400}) AS chunk_start FROM {table})
    GROUP BY chunk_start
    """
    for table, days, retention in (
        ("elevator_events", 7, "1 YEAR"),
        ("elevator_errors", 7, "1 YEAR"),
        ("elevator_door_stats", 7, "1 YEAR"),
        ("elevator_hourly_stats", 7, "2 YEARS"),
        ("elevator_availability", 7, "90 DAYS"),
        ("weather_observations", 28, "3 YEARS"),
        ("weather_hourly", 7, "90 DAYS"),
    )
)
