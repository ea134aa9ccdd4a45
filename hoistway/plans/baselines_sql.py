"""DuckDB reference queries for the day-of-week baselines, always fully recomputed from all events."""

from hoistway.plans.alerts_sql import ANOMALY_ALERT_RUN
from hoistway.plans.imports_sql import IMPORT_FLOOR_CSV
from hoistway.plans.shared_sql import DAILY_TRIPS, NOW, UNEXPIRED_EVENT, over

TRIP_BASELINES = f"""
SELECT * EXCLUDE (elevator_name) FROM (
    SELECT elevator_id, elevator_name, dayofweek(day)::INT AS day_of_week, count(*) AS sample_days,
           sum(trips)::BIGINT AS total_trips, avg(trips) AS mean_trips, stddev_samp(trips) AS std_trips
    FROM ({over(DAILY_TRIPS, elevator_events=f"FROM elevator_events WHERE ts < {NOW}")}) GROUP BY ALL
) LEFT JOIN (
    SELECT elevator_name, dayofweek(check_day)::INT AS day_of_week, severity FROM ({ANOMALY_ALERT_RUN})
) USING (elevator_name, day_of_week)
"""

_WITH_HISTORY = f"FROM (FROM elevator_events UNION ALL FROM ({IMPORT_FLOOR_CSV}))"

MAINTAIN_TRIP_BASELINES = " UNION ALL ".join(
    f"SELECT {stage} AS stage, * FROM ({over(TRIP_BASELINES, elevator_events=events_query)})"
    for stage, events_query in enumerate(
        (
            "FROM elevator_events",
            _WITH_HISTORY,
            f"{_WITH_HISTORY} WHERE {UNEXPIRED_EVENT}",
        ),
        1,
    )
)
