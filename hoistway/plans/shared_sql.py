"""DuckDB SQL fragments shared by the ``*_sql`` modules."""

NOW = "TIMESTAMPTZ '2025-04-04 21:00:00+00'"


def to_utc(ts: str = "ts") -> str:
    """Return SQL that converts a timestamp to UTC wall-clock time, regardless of the connection's time zone."""
    return f"timezone('UTC', {ts})"


def to_berlin_time(ts: str = "ts") -> str:
    return f"timezone('Europe/Berlin', {ts})"


def truncate_utc(unit: str, ts: str = "ts") -> str:
    """Return SQL that truncates ``ts`` to the start of its UTC hour or day."""
    return f"timezone('UTC', date_trunc('{unit}', {to_utc(ts)})::TIMESTAMP)"


def over(statement: str, **table_overrides: str) -> str:
    """Wrap a statement in CTEs that shadow the given tables. The override queries may read the original tables."""
    override_ctes = ", ".join(
        f"new_{name} AS ({query})" for name, query in table_overrides.items()
    )
    alias_ctes = ", ".join(f"{name} AS (FROM new_{name})" for name in table_overrides)
    return f"WITH {override_ctes} FROM (WITH {alias_ctes} FROM ({statement}))"


def round_ratio_half_up(numerator: str, denominator: str, digits: int) -> str:
    """Return SQL that rounds a ratio of integers half away from zero, using integer arithmetic."""
    scale = 10**digits
    return f"(sign({numerator}) * ((2 * {scale} * abs({numerator}) + {denominator}) // (2 * {denominator})) / {scale})"


def round_six_decimals(mean: str) -> str:
    """Return SQL that rounds a mean as a decimal, so floating-point summation error cannot shift an exact tie."""
    return f"round(({mean})::DECIMAL(28, 11), 6)::DOUBLE"


def json_field(json_expr: str, path: str, sql_type: str) -> str:
    """Return SQL that extracts the value at a JSON path, or NULL on a type mismatch."""
    integers = "'BIGINT', 'UBIGINT'"
    types = {
        "VARCHAR": "'VARCHAR'",
        "BOOLEAN": "'BOOLEAN'",
        "DOUBLE": f"{integers}, 'DOUBLE'",
    }.get(sql_type, integers)
    value = f"TRY_CAST(json_extract_string({json_expr}, '$.{path}') AS {sql_type})"
    return f"CASE WHEN json_type({json_expr}, '$.{path}') IN ({types}) THEN {value} END"


DAY = f"{to_utc()}::DATE"
UNEXPIRED_EVENT = "ts >= TIMESTAMPTZ '2024-04-04 00:00:00+00'"
KNOWN_DOOR = "door IN ('DOOR_A', 'DOOR_B', 'DOOR_C')"

DAILY_TRIPS = f"""
SELECT elevator_id, elevator_name, {DAY} AS day, count(*) AS trips
FROM elevator_events JOIN elevators USING (elevator_id)
GROUP BY ALL
"""

STATION_DAYS = f"""
SELECT station_id, {DAY} AS day, avg(temperature_avg) AS temperature_avg, sum(precipitation) AS precipitation
FROM weather_observations
GROUP BY ALL
"""

KNOWN_WEATHER = f"""
SELECT * FROM (
    SELECT *, 'observed' AS origin FROM ({STATION_DAYS})
    UNION ALL
    SELECT station_id, {DAY}, avg(temperature), sum(precipitation), 'hourly' FROM weather_hourly GROUP BY ALL
)
WHERE day <= DATE '2025-04-17'
QUALIFY row_number() OVER (PARTITION BY station_id, day ORDER BY origin) = 1
"""

SUCCESSFUL_POLLS = """
SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN body ELSE 'null' END::JSON AS body
FROM (SELECT DISTINCT * FROM api_polls WHERE http_status BETWEEN 200 AND 299)
"""

FLOOR_RECORDS = rf"""
WITH lists AS (
    SELECT *, CASE json_type(body) WHEN 'ARRAY' THEN json_extract(body, '$[*]') ELSE [body] END AS items
    FROM ({SUCCESSFUL_POLLS}) WHERE feed = 'floor'
), items AS (
    SELECT *, unnest(items) AS item, generate_subscripts(items, 1) - 1 AS list_index FROM lists
), located AS (
    SELECT *, json_extract(item, '$.' || coalesce(name_path, 'name')) AS name_json,
           json_extract(item, '$.' || coalesce(floor_path, 'currentFloor')) AS floor_json
    FROM items
)
SELECT poll_id, list_index::INT AS list_index, source_name, fetched_at,
       coalesce(nullif(name_override, ''),
                CASE json_type(name_json) WHEN 'VARCHAR' THEN name_json ->> '$' END) AS elevator_name,
       CASE WHEN json_type(floor_json) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              OR regexp_full_match(floor_json ->> '$', '\s*[+-]?\d+\s*')
            THEN trunc((floor_json ->> '$')::DOUBLE)::BIGINT END AS floor_no
FROM located
WHERE elevator_name IS NOT NULL AND floor_no IS NOT NULL
"""

EFFECTIVE_CORRECTIONS = """
SELECT elevator_id, original_time AS ts, correction_id, new_floor
FROM elevator_corrections
WHERE new_floor BETWEEN 0 AND 100
QUALIFY row_number() OVER (PARTITION BY elevator_id, original_time ORDER BY corrected_at DESC, correction_id DESC) = 1
"""

CSV_SENSORS = """
SELECT elevator_id, min(sensor_id) AS csv_sensor_id FROM sensors WHERE sensor_type = 'csv_import' GROUP BY ALL
"""
