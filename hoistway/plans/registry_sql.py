"""The registry reports and jobs in DuckDB SQL."""

from hoistway.plans.shared_sql import CSV_SENSORS, NOW, json_field

_META = "if(json_valid(meta), meta, 'null')"

LIFT_DIRECTORY = f"""
SELECT elevator_id, elevator_name, row_number() OVER (ORDER BY elevator_name) AS rank_no,
       CASE WHEN contains(elevator_name, 'Expresslift') THEN 'Express'
            WHEN contains(elevator_name, 'Lastenlift') THEN 'Cargo'
            WHEN contains(elevator_name, 'Foyer') THEN 'Lobby' ELSE elevator_name END AS short_label,
       max_floor, csv_sensor_id
FROM elevators LEFT JOIN ({CSV_SENSORS}) USING (elevator_id)
"""

LIFTS_IN_BBOX = f"""
SELECT elevator_id, elevator_name, {json_field(_META, "building", "VARCHAR")} AS building,
       TRY_CAST({_META} ->> '$.lat' AS DOUBLE) AS lat, TRY_CAST({_META} ->> '$.lon' AS DOUBLE) AS lon
FROM elevators WHERE lat BETWEEN 49.0 AND 49.3 AND lon BETWEEN 9.1 AND 9.3
"""

BACKFILL_LIFT_METADATA = rf"""
WITH ruled AS (
    SELECT elevator_id, elevator_name, meta AS stored,
           CASE WHEN regexp_replace(meta, '\s', '', 'g') <> '{{}}' THEN NULL
                WHEN contains(elevator_name, 'Lastenlift') THEN 1
                WHEN contains(elevator_name, 'Süd') THEN 2 END AS rule_no
    FROM elevators
), filled AS (
    SELECT *, CASE rule_no WHEN 1 THEN '{{"building": "Depot", "max_speed_mps": 1.0}}'
                           WHEN 2 THEN '{{"building": "South wing", "max_speed_mps": 1.6}}' ELSE stored END AS meta
    FROM ruled
)
SELECT elevator_id, elevator_name, rule_no, {json_field(_META, "building", "VARCHAR")} AS building, meta FROM filled
"""

REGISTER_CSV_SENSORS = f"""
SELECT elevator_id, sensor_name, sensor_id, sensor_type, endpoint, meta,
       {json_field(_META, "filename", "VARCHAR")} AS filename, is_active, registered_at, false AS added
FROM sensors
UNION ALL
SELECT elevator_id, sensor_name,
       (SELECT coalesce(max(sensor_id), 0) FROM sensors) + row_number() OVER (ORDER BY elevator_id), 'csv_import', NULL,
       json_object('filename', elevator_name || '.csv', 'format', 'semicolon-separated')::VARCHAR,
       elevator_name || '.csv', true, {NOW}, true
FROM (SELECT *, 'CSV ' || elevator_name AS sensor_name FROM elevators)
ANTI JOIN sensors USING (elevator_id, sensor_name)
"""

REPAIR_LIFT_REGISTRY = """
SELECT elevator_name, if(contains(elevator_name, '?'), 'deleted', 'kept') AS outcome, elevator_id AS stored_id,
       NULL::BIGINT AS new_id, site, max_floor,
       (SELECT count(*) FROM sensors s WHERE s.elevator_id = e.elevator_id AND contains(elevator_name, '?'))
           AS sensors_removed
FROM elevators e
UNION ALL
SELECT listed, 'inserted', NULL,
       (SELECT coalesce(max(elevator_id), 0) FROM elevators) + row_number() OVER (ORDER BY listed), NULL, 10, 0
FROM (
    SELECT file_name[:-5] AS listed FROM import_files WHERE file_name LIKE '%.csv' AND NOT contains(file_name, '?')
    EXCEPT SELECT elevator_name FROM elevators WHERE NOT contains(elevator_name, '?')
)
"""
