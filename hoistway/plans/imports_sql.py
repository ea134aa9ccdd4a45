"""DuckDB reference queries for the floor CSV import."""

from hoistway.plans.shared_sql import CSV_SENSORS

_PARSED = r"""
WITH files AS (
    SELECT file_name, file_name[:-5] AS elevator_name,
           [line FOR line IN string_split_regex(replace(decode(file_bytes), chr(65279), ''), '\r\n|\r|\n')
            IF trim(line) <> ''] AS lines
    FROM import_files WHERE file_name LIKE '%.csv'
), headed AS (
    SELECT *, [lower(trim(heading)) FOR heading IN string_split(lines[1], ';')] AS headings,
           list_position(headings, 'timestamp') AS time_at, list_position(headings, 'floor') AS floor_at
    FROM files LEFT JOIN elevators USING (elevator_name)
), fields AS (
    SELECT file_name, line_no, nullif(trim(string_split(line, ';')[time_at]), '') AS time_text,
           nullif(trim(string_split(line, ';')[floor_at]), '') AS floor_text
    FROM (
        SELECT file_name, time_at, floor_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
        FROM headed
    )
    WHERE line_no > 1
), parsed AS (
    SELECT *, timezone('UTC', try_strptime(time_text, '%Y-%m-%d %H:%M:%S')) AS ts,
           CASE WHEN regexp_full_match(floor_text, '[+-]?\d+') THEN floor_text::HUGEINT END AS floor_no,
           coalesce(ts IS NOT NULL AND floor_no >= 0, false) AS kept
    FROM fields
), outcomes AS (
    SELECT file_name, elevator_id, max_floor,
           CASE WHEN elevator_id IS NULL THEN 'unknown_lift'
                WHEN time_at IS NULL OR floor_at IS NULL THEN 'missing_column'
                WHEN count(time_text) > count(ts) OR count(floor_text) > count(floor_no) THEN 'bad_value'
                WHEN bool_or(kept AND floor_no > 100) THEN 'floor_range' ELSE 'ok' END AS outcome
    FROM headed LEFT JOIN parsed USING (file_name)
    GROUP BY file_name, elevator_id, max_floor, time_at, floor_at
)
"""

FLOOR_IMPORT_REPORT = f"""
{_PARSED}
SELECT * FROM (SELECT file_name, outcome FROM outcomes)
LEFT JOIN (
    SELECT file_name, count(line_no) AS data_lines, count(*) FILTER (NOT kept) AS dropped_lines,
           count(DISTINCT (ts, floor_no)) FILTER (kept) AS accepted_rows,
           count(DISTINCT (ts, floor_no)) FILTER (kept AND floor_no > max_floor) AS suspect_rows,
           min(ts) FILTER (kept) AS first_ts, max(ts) FILTER (kept) AS last_ts
    FROM outcomes LEFT JOIN parsed USING (file_name) WHERE outcome = 'ok' GROUP BY file_name
) USING (file_name)
"""

IMPORT_FLOOR_CSV = f"""
{_PARSED}
SELECT elevator_id, ts, floor_no::SMALLINT AS floor_no, 'csv' AS event_source, csv_sensor_id AS sensor_id,
       '{{}}' AS attrs, if(floor_no <= max_floor, 1, 2)::SMALLINT AS quality_flag
FROM outcomes JOIN parsed USING (file_name) LEFT JOIN ({CSV_SENSORS}) USING (elevator_id)
ANTI JOIN elevator_events USING (elevator_id, ts)
WHERE outcome = 'ok' AND kept
QUALIFY row_number() OVER (PARTITION BY elevator_id, ts ORDER BY line_no) = 1
"""
