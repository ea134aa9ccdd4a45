"""The reports of two daily runs on one store, in DuckDB SQL."""

from hoistway.plans.alerts_sql import trip_scores_sql
from hoistway.plans.shared_sql import DAY, EFFECTIVE_CORRECTIONS, to_utc
from hoistway.streaming.ingest_sql import INGEST_FLOOR_POLLS


def _corrections_before(cutoff_ts: str) -> str:
    return f"""(
    WITH logged AS (FROM elevator_corrections WHERE corrected_at < {cutoff_ts})
    FROM (WITH elevator_corrections AS (FROM logged) {EFFECTIVE_CORRECTIONS})
    )"""


def _daily_run_sql(previous_ts: str, current_ts: str) -> str:
    previous_ts, current_ts = (
        f"TIMESTAMPTZ '{ts}'" for ts in (previous_ts, current_ts)
    )
    return f"""(
    WITH stored AS (
        SELECT *, false AS is_added FROM elevator_events
        UNION ALL SELECT *, ts >= {previous_ts} FROM ({INGEST_FLOOR_POLLS}) WHERE ts < {current_ts}
    ), corrected AS (
        SELECT elevator_id, ts, is_added, coalesce(if(is_added, NULL, earlier.new_floor), floor_no) AS floor_before,
               coalesce(later.new_floor, floor_no) AS floor_after
        FROM stored LEFT JOIN {_corrections_before(previous_ts)} earlier USING (elevator_id, ts)
        LEFT JOIN {_corrections_before(current_ts)} later USING (elevator_id, ts)
    ), days AS (
        SELECT elevator_id, {DAY} AS day, count(*) FILTER (is_added) AS added_events,
               count(*) FILTER (floor_before <> floor_after) AS changed_floors, count(*) AS trip_count,
               avg(floor_after) AS avg_floor
        FROM corrected GROUP BY ALL
    ), alerts AS (
        WITH elevator_events AS (FROM corrected)
        SELECT elevator_id, day, if(abs(z_score) >= 2, 'KRITISCH', 'WARNUNG') AS severity
        FROM ({trip_scores_sql(f"ts < {current_ts}")})
        WHERE is_sound AND anomaly_status <> 'Normal' AND day >= {to_utc(current_ts)}::DATE - 1
    )
    SELECT {current_ts} AS run_at, * FROM days LEFT JOIN alerts USING (elevator_id, day)
    WHERE added_events > 0 OR changed_floors > 0 OR severity IS NOT NULL
    )"""


_FIRST = "2025-04-04 07:00:00+00"
_SECOND = "2025-04-05 07:00:00+00"

DAILY_CATCH_UP_RUN = (
    f"{_daily_run_sql('-infinity', _FIRST)} UNION ALL {_daily_run_sql(_FIRST, _SECOND)}"
)
