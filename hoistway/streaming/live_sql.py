"""DuckDB reference SQL for the expected output of the end-to-end services once they have caught up."""

from hoistway.plans.alerts_sql import (
    ALERT_NO_DATA,
    ALERT_TRIP_DEVIATION,
    TICKS_WITHIN_HOUR,
)
from hoistway.plans.imports_sql import IMPORT_FLOOR_CSV
from hoistway.plans.loads_sql import LOAD_AVAILABILITY_POLLS, LOAD_FAULT_POLLS
from hoistway.plans.rollups_sql import rollup_sql
from hoistway.plans.shared_sql import NOW, UNEXPIRED_EVENT, over
from hoistway.plans.upkeep_sql import APPLY_CORRECTIONS
from hoistway.streaming.ingest_sql import INGEST_FLOOR_POLLS

_ADDED_TRIPS = "count(is_added) AS added_trips"

LIVE_FLOOR_ROLLUPS = f"""
WITH all_events AS (FROM elevator_events UNION ALL BY NAME SELECT *, true AS is_added FROM ({INGEST_FLOOR_POLLS}))
FROM (
    WITH elevator_events AS (FROM all_events)
    SELECT 'hour' AS grain, * FROM ({rollup_sql("hour", further=_ADDED_TRIPS)})
    UNION ALL SELECT 'day', * FROM ({rollup_sql("day", further=_ADDED_TRIPS)})
)
"""


def _build_state_changes_sql(
    rule_name: str,
    stored: str,
    added: str,
    value_expr: str,
    if_empty: int,
    breach_condition: str,
) -> str:
    return f"""(
    WITH windows AS (
        SELECT elevator_id, tick, {value_expr} AS reading
        FROM (SELECT *, {TICKS_WITHIN_HOUR} AS tick FROM (FROM {stored} UNION ALL BY NAME FROM ({added}))) GROUP BY ALL
    ), every_tick AS (
        SELECT elevator_id,
               unnest(generate_series(min(tick), TIMESTAMPTZ '2025-04-05 01:00:00+00', INTERVAL 10 MINUTES)) AS tick
        FROM windows GROUP BY elevator_id
    ), states AS (
        SELECT elevator_id, tick, coalesce(reading, {if_empty})::DOUBLE AS rule_value,
               CASE WHEN NOT coalesce(reading, {if_empty}) {breach_condition} THEN 'ok'
                    WHEN lag(reading) OVER (PARTITION BY elevator_id ORDER BY tick) {breach_condition} THEN 'firing'
                    ELSE 'pending' END AS state
        FROM every_tick LEFT JOIN windows USING (elevator_id, tick)
    )
    SELECT '{rule_name}' AS rule_name, elevator_id, tick,
           lag(state, 1, 'ok') OVER (PARTITION BY elevator_id ORDER BY tick) AS previous_state, state, rule_value
    FROM states QUALIFY state <> previous_state
    )"""


LIVE_CONTROLLER_ALERTS = " UNION ALL ".join(
    _build_state_changes_sql(*rule)
    for rule in (
        (
            "error_rate",
            "elevator_errors",
            LOAD_FAULT_POLLS,
            "count(*) FILTER (event_type = 'ERROR')",
            0,
            "> 5",
        ),
        (
            "low_availability",
            "elevator_availability",
            LOAD_AVAILABILITY_POLLS,
            "favg(availability_pct)",
            100,
            "< 95",
        ),
    )
)

_EVENTS_WITH_POLLS = f"FROM elevator_events UNION ALL FROM ({INGEST_FLOOR_POLLS})"
_EVENTS_WITH_HISTORY_AND_POLLS = over(
    _EVENTS_WITH_POLLS,
    elevator_events=f"FROM elevator_events UNION ALL FROM ({IMPORT_FLOOR_CSV})",
)
_RAW_TRIPS = f"count(*) FILTER ({UNEXPIRED_EVENT}) AS raw_trips"

LIVE_STORE_MAINTENANCE = over(
    " UNION ALL ".join(
        f"SELECT '{grain}' AS grain, * FROM ({rollup_sql(grain, further=_RAW_TRIPS)})"
        for grain in ("hour", "day")
    ),
    elevator_events=over(
        APPLY_CORRECTIONS, elevator_events=_EVENTS_WITH_HISTORY_AND_POLLS
    ),
)

_USAGE_CHANGES = " UNION ALL ".join(
    f"""(
    SELECT '{rule_name}' AS rule_name, tick, lag(state, 1, 'ok') OVER (ORDER BY tick) AS previous_state, state,
           {value_column}::DOUBLE AS rule_value, severity
    FROM ({states_sql.replace(NOW, "TIMESTAMPTZ '2025-04-06 12:00:00+00'")}) QUALIFY state <> previous_state
    )"""
    for rule_name, value_column, states_sql in (
        ("no_data", "event_count", ALERT_NO_DATA),
        ("trip_deviation", "deviation_pct", ALERT_TRIP_DEVIATION),
    )
)

LIVE_USAGE_ALERTS = over(_USAGE_CHANGES, elevator_events=_EVENTS_WITH_POLLS)
