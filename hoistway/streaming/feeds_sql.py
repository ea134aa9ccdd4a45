"""DuckDB reference SQL for the expected combined output of all feeds once they have caught up."""

from hoistway.plans.loads_sql import INGEST_WEATHER_POLLS
from hoistway.plans.shared_sql import DAY, FLOOR_RECORDS
from hoistway.streaming.ingest_sql import (
    CONTROLLER_ROWS,
    INGEST_FLOOR_POLLS,
    STREAM_WEATHER_HOURLY,
)

_DEAD_LETTERS = f"SELECT fetched_at AS ts FROM ({FLOOR_RECORDS}) ANTI JOIN elevators USING (elevator_name)"
_WEATHER = {
    "weather_observations": INGEST_WEATHER_POLLS,
    "weather_hourly": STREAM_WEATHER_HOURLY,
}

LIVE_ALL_FEEDS = " UNION ALL ".join(
    f"""
    SELECT '{target}' AS target, {DAY} AS day, count(*) FILTER (NOT is_new) AS stored_rows,
           count(*) FILTER (is_new) AS added_rows, max(ts) AS newest_ts
    FROM (SELECT ts, false AS is_new FROM {stored} UNION ALL SELECT ts, true FROM ({added}))
    GROUP BY day
    """
    for target, stored, added in (
        ("floor", "elevator_events", INGEST_FLOOR_POLLS),
        *CONTROLLER_ROWS,
        *(
            (name, name, f"FROM ({query}) ANTI JOIN {name} USING (station_id, ts)")
            for name, query in _WEATHER.items()
        ),
        ("dead_letters", "elevator_events WHERE false", _DEAD_LETTERS),
    )
)
