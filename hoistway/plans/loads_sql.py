"""The poll loads in DuckDB SQL."""

from hoistway.plans.shared_sql import SUCCESSFUL_POLLS, json_field

_CONTROLLER_POLLS = f"""
SELECT p.*, elevator_id
FROM ({SUCCESSFUL_POLLS}) p JOIN elevators ON elevator_name = coalesce(nullif(name_override, ''), source_name)
WHERE regexp_matches(url, '/controllers/[0-9]+$')
"""

WEATHER_ENTRIES = f"""
SELECT source_name AS station_id, poll_id, fetched_at, json_extract(body, '/' || source_name) AS entry
FROM ({SUCCESSFUL_POLLS}) WHERE feed = 'weather'
"""


def dated_items(polls_sql: str, feed: str, time_field: str = "timestamp") -> str:
    """Build a query that unnests a feed's JSON array bodies and keeps items with a valid timestamp."""
    return rf"""
    SELECT *, {json_field("item", time_field, "VARCHAR")} AS spelt,
           CASE WHEN regexp_matches(spelt, '^\d+-\d+-\d+T.*(Z|[+-]\d\d:\d\d)$') THEN TRY_CAST(spelt AS TIMESTAMPTZ)
                WHEN regexp_matches(spelt, '^\d+-\d+-\d+') THEN timezone('UTC', TRY_CAST(spelt AS TIMESTAMP)) END AS ts
    FROM (
        SELECT *, unnest(json_extract(body, '$[*]')) AS item,
               generate_subscripts(json_extract(body, '$[*]'), 1) AS place
        FROM ({polls_sql}) WHERE feed = '{feed}' AND json_type(body) = 'ARRAY'
    )
    WHERE ts IS NOT NULL
    """


def door_entries(polls_sql: str) -> str:
    keys = "json_keys(item, '$.doorsPeriods')"
    return f"""
    SELECT *, json_extract(item, '/doorsPeriods/' || door_key) AS entry,
           coalesce({json_field("entry", "door", "VARCHAR")}, door_key) AS door
    FROM (
        SELECT *, unnest({keys}) AS door_key, generate_subscripts({keys}, 1) AS door_place
        FROM ({dated_items(polls_sql, "doors")})
    )
    """


def identifier(field: str) -> str:
    return f"CASE WHEN json_type(item, '$.{field}') IN ('VARCHAR', 'BIGINT', 'UBIGINT') THEN item ->> '$.{field}' END"


def _fields(json_expr: str, sql_type: str, **paths: str) -> str:
    return ", ".join(
        f"{json_field(json_expr, path, sql_type)} AS {column}"
        for column, path in paths.items()
    )


def _statistics(feed: str, measures: str) -> str:
    return f"""
    SELECT elevator_id, ts, {measures}
    FROM ({dated_items(_CONTROLLER_POLLS, feed)})
    ANTI JOIN (SELECT * FROM elevator_hourly_stats WHERE {feed} IS NOT NULL) USING (elevator_id, ts)
    QUALIFY row_number() OVER (PARTITION BY elevator_id, ts ORDER BY fetched_at, poll_id, place) = 1
    """


LOAD_AVAILABILITY_POLLS = f"""
SELECT poll_id, elevator_id, fetched_at AS ts,
       {json_field("body", "availability.percentage", "DOUBLE")} AS availability_pct,
       {json_field("body", "availability.availabilityLevel", "VARCHAR")} AS availability_level,
       {json_field("body", "condition", "VARCHAR")} AS lift_condition,
       {json_field("body", "running.operatingCategory", "VARCHAR")} AS operating_category,
       {json_field("body", "connection.online", "BOOLEAN")} AS is_online
FROM ({_CONTROLLER_POLLS}) WHERE feed = 'availability' AND json_type(body) = 'OBJECT'
"""

LOAD_FAULT_POLLS = f"""
WITH messages AS (
    SELECT *, {identifier("id")} AS api_event_id FROM ({dated_items(_CONTROLLER_POLLS, "faults", "date")})
)
SELECT elevator_id, ts, api_event_id,
       if(coalesce((item -> '$.fstId')::VARCHAR, 'null') IN ('null', '""', '0'), 'EVENT', 'ERROR') AS event_type,
       {json_field("item", "category", "VARCHAR")} AS category, {json_field("item", "floor", "SMALLINT")} AS floor_no,
       {json_field("item", "posMM", "INT")} AS pos_mm, {identifier("e4Id")} AS e4_id, {identifier("fstId")} AS fst_id,
       coalesce(nullif((item -> '$.details')::VARCHAR, 'null'), '{{}}') AS details
FROM messages m
WHERE NOT EXISTS (
    SELECT 1 FROM elevator_errors s
    WHERE s.elevator_id = m.elevator_id AND s.ts = m.ts AND s.api_event_id IS NOT DISTINCT FROM m.api_event_id
)
QUALIFY row_number() OVER (PARTITION BY elevator_id, ts, api_event_id ORDER BY fetched_at, poll_id, place) = 1
"""

_DOOR_MEASURES = _fields(
    "entry",
    "INT",
    avg_opening_ms="avg.openingTime",
    avg_closing_ms="avg.closingTime",
    reversing_count="count.reversing",
    cycles_count="count.cycles",
    photocell_activations="photocell.activations",
    photocell_time_ms="photocell.timeSpent",
)

LOAD_DOOR_POLLS = f"""
SELECT elevator_id, ts, door, {json_field("item", "floor", "SMALLINT")} AS floor_no, {_DOOR_MEASURES}
FROM ({door_entries(_CONTROLLER_POLLS)}) ANTI JOIN elevator_door_stats USING (elevator_id, ts, door)
QUALIFY row_number() OVER (PARTITION BY elevator_id, ts, door ORDER BY fetched_at, poll_id, place, door_place) = 1
"""

_COUNT_MEASURES = (
    _fields(
        "item",
        "INT",
        car_calls="count.carCalls",
        landing_calls="count.landingCalls",
        standard_drives="count.standardDrives",
        park_drives="count.parkDrives",
        motor_start_up="count.motorStartUpwards",
        motor_start_down="count.motorStartDownwards",
    ),
    _fields("item", "BIGINT", total_distance_mm="totalDistanceDriven"),
    _fields(
        "item",
        "DOUBLE",
        avg_car_calls_main="avg.carCallsLeavingMain",
        avg_car_loading="avg.carLoading",
    ),
)

LOAD_COUNT_POLLS = _statistics("counts", ", ".join(_COUNT_MEASURES))

_DURATION_MEASURES = _fields(
    "item",
    "BIGINT",
    drive_ms="time.drive",
    idle_ms="time.idle",
    drive_up_ms="time.driveUp",
    drive_down_ms="time.driveDown",
    loading_ms="time.loading",
    light_off_ms="time.lightOff",
    esm_sleep_ms="time.esmSleep",
)

LOAD_DURATION_POLLS = _statistics("durations", _DURATION_MEASURES)

DAYS_WITH_WINNING_POLL = f"""
WITH items AS (
    SELECT *, unnest(json_extract(entry, '$.days[*]')) AS item,
           generate_subscripts(json_extract(entry, '$.days[*]'), 1) AS place
    FROM ({WEATHER_ENTRIES})
), days AS (
    SELECT *, timezone('UTC', try_strptime(item ->> '$.dayDate', '%Y-%m-%d') + INTERVAL 12 HOURS) AS ts,
           {_fields("item", "INT", low="temperatureMin", high="temperatureMax", rain="precipitation")},
           round_even((low::DOUBLE + high) / 2, 0) / 10 AS mean
    FROM items
), winners AS (
    SELECT station_id, ts, low / 10 AS temperature_min, high / 10 AS temperature_max, mean AS temperature_avg,
           rain / 10 AS precipitation, {_fields("item", "DOUBLE", wind_speed="windSpeed")},
           {_fields("item", "INT", sunshine_min="sunshine", icon="icon")}, poll_id
    FROM days WHERE ts IS NOT NULL AND coalesce(mean BETWEEN -50 AND 60, true)
    QUALIFY row_number() OVER (PARTITION BY station_id, ts ORDER BY fetched_at DESC, poll_id DESC, place DESC) = 1
)
SELECT w.* EXCLUDE (poll_id), if(s.ts IS NULL, 'dwd_daily', s.weather_source) AS weather_source, poll_id
FROM winners w LEFT JOIN weather_observations s ON s.station_id = w.station_id AND s.ts = w.ts
UNION ALL
SELECT *, NULL FROM weather_observations ANTI JOIN winners USING (station_id, ts)
"""

INGEST_WEATHER_POLLS = f"SELECT * EXCLUDE (poll_id) FROM ({DAYS_WITH_WINNING_POLL})"
