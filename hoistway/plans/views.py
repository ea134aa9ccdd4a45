"""Spark SQL views that expose dashboard reports over a store's published tables.

Each view returns the same result as the report of the same name, in any session time zone. Views are stored as SQL
text and do not call into this library. ``{db}`` is a placeholder for the database name, and a view may only
reference views defined before it.
"""

from collections.abc import Sequence
from fractions import Fraction

from hoistway.functions.numeric import FLOAT_TOLERANCE
from hoistway.operators import anomalies, weather

_DAY = "date_from_unix_date(CAST(floor(unix_seconds(ts) / 86400) AS int))"
_HOUR_NO = "floor(unix_seconds(ts) / 3600)"
_HOUR = f"CAST(pmod({_HOUR_NO}, 24) AS int)"


def _trip_counts_sql(*group_exprs: str) -> str:
    """Build SQL that counts ``trips`` per registered lift and group, aggregating before the registry join."""
    counts = f"SELECT elevator_id, {', '.join(group_exprs)}, count(*) AS trips FROM {{db}}.elevator_events GROUP BY ALL"
    return f"({counts}) JOIN {{db}}.elevators USING (elevator_id)"


def _observed_days_sql(condition: str) -> str:
    return f"""
    {_trip_counts_sql(f"{_DAY} AS day")} JOIN (
        SELECT station_id, {_DAY} AS day, avg(temperature_avg) AS temperature, sum(precipitation) AS rain
        FROM {{db}}.weather_observations WHERE {condition} GROUP BY ALL
    ) USING (station_id, day)
    """


def _correlation_sql(measure: str) -> str:
    """Build SQL for the Pearson correlation of ``measure`` and trips, to three decimals; null if either is constant."""
    trips = f"if({measure} IS NULL, NULL, trips)"
    r = f"try_divide(covar_pop({trips}, {measure}), stddev_pop({trips}) * stddev_pop({measure}))"
    both_vary = f"min({trips}) < max({trips}) AND min({measure}) < max({measure})"
    return (
        f"if({both_vary}, round({r} + signum({r}) * {FLOAT_TOLERANCE}, 3) + 0D, NULL)"
    )


def _exceeds_z_score(threshold: float) -> str:
    threshold_squared = Fraction(str(threshold)) ** 2
    return f"excess * {threshold_squared.denominator} > spread * {threshold_squared.numerator}"


def _band_index_sql(measure: str, edges: Sequence[float]) -> str:
    return " + ".join(["1", *(f"CAST({measure} >= {edge} AS int)" for edge in edges)])


def _trips_by_band_sql(band_expr: str, condition: str) -> str:
    return f"""
    SELECT elevator_id, elevator_name, {band_expr}, round(avg(trips), 1) AS avg_trips_per_day, count(*) AS sample_days
    FROM {_observed_days_sql(condition)} GROUP BY ALL
    """


VIEWS = {
    "current_floor": """
    SELECT elevator_id, elevator_name, site, current_floor, last_seen
    FROM (
        SELECT elevator_id, max_by(floor_no, ts) AS current_floor, max(ts) AS last_seen
        FROM {db}.elevator_events GROUP BY ALL
    ) JOIN {db}.elevators USING (elevator_id)
    """,
    "trips_per_hour": f"""
    SELECT elevator_id, elevator_name, timestamp_seconds(hour_no * 3600) AS hour_start, trips AS trip_count
    FROM {_trip_counts_sql(f"{_HOUR_NO} AS hour_no")}
    """,
    "floor_frequency": f"SELECT elevator_id, elevator_name, floor_no, trips AS visits FROM {_trip_counts_sql('floor_no')}",
    "api_events": """
    SELECT elevator_id, elevator_name, site, ts, floor_no, event_source
    FROM {db}.elevator_events JOIN {db}.elevators USING (elevator_id) WHERE event_source = 'api'
    """,
    "hourly_pattern": f"""
    SELECT elevator_id, elevator_name, CAST(pmod(hour_no, 24) AS int) AS hour_of_day, sum(trips) AS total_events,
           round(avg(trips), 2) AS avg_trips_per_hour
    FROM {_trip_counts_sql(f"{_HOUR_NO} AS hour_no")} GROUP BY ALL
    """,
    "weekday_pattern": f"""
    SELECT elevator_id, elevator_name, dayofweek(day) - 1 AS day_of_week, sum(trips) AS total_events,
           round(avg(trips), 2) AS avg_trips_per_day
    FROM {_trip_counts_sql(f"{_DAY} AS day")} GROUP BY ALL
    """,
    "floor_by_hour": f"""
    SELECT elevator_id, elevator_name, hour_of_day, floor_no, trips AS occurrences
    FROM {_trip_counts_sql(f"{_HOUR} AS hour_of_day", "floor_no")}
    """,
    "recommended_floor": """
    SELECT elevator_id, elevator_name, hour_of_day,
           min_by(floor_no, struct(-occurrences, floor_no)) AS recommended_floor, max(occurrences) AS occurrences,
           round(100 * max(occurrences) / sum(occurrences), 1) AS confidence_pct
    FROM {db}.floor_by_hour GROUP BY ALL
    """,
    # The squared z-score is excess / spread. Both are integers, so threshold checks and rounding ties are exact.
    "trip_anomalies": f"""
    WITH sums AS (
        SELECT elevator_id, elevator_name, day, trips, count(*) OVER weekday AS n, sum(trips) OVER weekday AS total,
               sum(CAST(trips AS decimal(38, 0)) * trips) OVER weekday AS squares
        FROM {_trip_counts_sql(f"{_DAY} AS day")} WINDOW weekday AS (PARTITION BY elevator_id, dayofweek(day))
    ), gaps AS (
        SELECT *, n * trips - total AS gap, CAST(gap AS decimal(38, 0)) * gap * (n - 1) AS excess,
               n * (n * squares - CAST(total AS decimal(38, 0)) * total) AS spread,
               floor(100 * sqrt(try_divide(CAST(excess AS double), CAST(spread AS double)))) AS hundredths
        FROM sums
    )
    SELECT elevator_id, elevator_name, day, trips, round(total / n, 1) AS expected_trips,
           CAST(signum(gap) AS bigint)
               * (hundredths + CAST(40000 * excess >= spread * (2 * hundredths + 1) * (2 * hundredths + 1) AS int))
               / 100 AS z_score,
           CASE WHEN {_exceeds_z_score(anomalies.OUTLIER_Z)} THEN '{anomalies.OUTLIER}'
                WHEN {_exceeds_z_score(anomalies.NOTABLE_Z)} THEN '{anomalies.NOTABLE}'
                ELSE '{anomalies.NORMAL}' END AS anomaly_status
    FROM gaps WHERE n >= {anomalies.MIN_BASELINE_DAYS} AND spread > 0
    """,
    "trips_with_weather": f"""
    SELECT elevator_id, elevator_name, day, trips AS trip_count, {", ".join(weather.MEASURES)}
    FROM {_trip_counts_sql(f"{_DAY} AS day")} LEFT JOIN (
        SELECT station_id, {_DAY} AS day, {", ".join(f"max_by({name}, ts) AS {name}" for name in weather.MEASURES)}
        FROM {{db}}.weather_observations GROUP BY ALL
    ) USING (station_id, day)
    """,
    "weather_correlation": f"""
    SELECT elevator_id, elevator_name, {_correlation_sql("temperature")} AS corr_temperature,
           {_correlation_sql("rain")} AS corr_precipitation, count(*) AS sample_days
    FROM {_observed_days_sql("true")} GROUP BY ALL HAVING count(*) >= {weather.MIN_CORRELATION_DAYS}
    """,
    "trips_by_temperature": _trips_by_band_sql(
        f"{_band_index_sql('temperature', weather.TEMPERATURE_EDGES)} AS temp_band",
        "temperature_avg IS NOT NULL",
    ),
    "trips_by_precipitation": _trips_by_band_sql(
        f"if(rain = 0, 1, 1 + {_band_index_sql('rain', weather.RAIN_EDGES)}) AS rain_band",
        "precipitation IS NOT NULL",
    ),
    "latest_forecast": """
    SELECT elevator_name, ts, model, forecast_date, greatest(yhat, 0D) AS forecast_trips,
           greatest(yhat_lower, 0D) AS ci_lower, greatest(yhat_upper, 0D) AS ci_upper
    FROM (
        SELECT *, row_number() OVER (PARTITION BY elevator_name, ts ORDER BY forecast_date DESC, model) AS place
        FROM {db}.elevator_forecast
    ) WHERE place = 1
    """,
}
