"""The expected contents of each published table and view, in DuckDB SQL."""

from hoistway.plans import alerts_sql, usage_sql, weather_sql
from hoistway.plans.loads_sql import INGEST_WEATHER_POLLS
from hoistway.plans.rollups_sql import rollup_sql
from hoistway.plans.shared_sql import over
from hoistway.plans.upkeep_sql import APPLY_CORRECTIONS
from hoistway.streaming.ingest_sql import STREAM_WEATHER_HOURLY


def _retention_sql(query: str, cutoff_date: str) -> str:
    return f"FROM ({query}) WHERE ts >= TIMESTAMPTZ '{cutoff_date} 00:00:00+00'"


_TABLES = {
    "elevators": "FROM elevators",
    "elevator_forecast": "FROM elevator_forecast",
    "elevator_events": _retention_sql(APPLY_CORRECTIONS, "2024-04-04"),
    "elevator_errors": _retention_sql("FROM elevator_errors", "2024-04-04"),
    "elevator_door_stats": _retention_sql("FROM elevator_door_stats", "2024-04-04"),
    "elevator_hourly_stats": _retention_sql("FROM elevator_hourly_stats", "2023-03-30"),
    "elevator_availability": _retention_sql("FROM elevator_availability", "2025-01-02"),
    "weather_observations": _retention_sql(INGEST_WEATHER_POLLS, "2022-03-17"),
    "weather_hourly": _retention_sql(STREAM_WEATHER_HOURLY, "2025-01-02"),
    "floor_rollup_hourly": rollup_sql("hour"),
    "floor_rollup_daily": rollup_sql("day"),
}

VIEWS = {
    "current_floor": usage_sql.CURRENT_FLOOR,
    "trips_per_hour": usage_sql.TRIPS_PER_HOUR,
    "floor_frequency": usage_sql.FLOOR_FREQUENCY,
    "api_events": usage_sql.API_EVENTS,
    "hourly_pattern": usage_sql.HOURLY_PATTERN,
    "weekday_pattern": usage_sql.WEEKDAY_PATTERN,
    "floor_by_hour": usage_sql.FLOOR_BY_HOUR,
    "recommended_floor": usage_sql.RECOMMENDED_FLOOR,
    "trip_anomalies": alerts_sql.TRIP_ANOMALIES,
    "trips_with_weather": weather_sql.TRIPS_WITH_WEATHER,
    "weather_correlation": weather_sql.WEATHER_CORRELATION,
    "trips_by_temperature": weather_sql.TRIPS_BY_TEMPERATURE,
    "trips_by_precipitation": weather_sql.TRIPS_BY_PRECIPITATION,
    "latest_forecast": """
    SELECT DISTINCT ON (elevator_name, ts) elevator_name, ts, model, forecast_date, greatest(yhat, 0) AS forecast_trips,
           greatest(yhat_lower, 0) AS ci_lower, greatest(yhat_upper, 0) AS ci_upper
    FROM elevator_forecast ORDER BY forecast_date DESC, model
    """,
}

_TIME_COLUMNS = {
    **dict.fromkeys(("api_events", "latest_forecast", *list(_TABLES)[1:]), "ts"),
    **dict.fromkeys(("floor_rollup_hourly", "floor_rollup_daily"), "bucket"),
}


def _relation_summary_sql(name: str) -> str:
    time_expr = _TIME_COLUMNS.get(name, "NULL::TIMESTAMPTZ")
    kind = "view" if name in VIEWS else "table"
    return f"""
    SELECT '{name}' AS relation_name, '{kind}' AS kind, count(*) AS row_count,
           min({time_expr}) AS first_ts, max({time_expr}) AS last_ts
    FROM ({VIEWS.get(name, f"FROM {name}")})
    """


PUBLISH_STORE = over(
    " UNION ALL ".join(map(_relation_summary_sql, [*_TABLES, *VIEWS])), **_TABLES
)
