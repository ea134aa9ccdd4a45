"""The floor rollups in DuckDB SQL."""

from hoistway.plans.shared_sql import EFFECTIVE_CORRECTIONS, truncate_utc


def rollup_sql(unit: str, predicate: str = "true", further: str = "") -> str:
    """Build an hourly or daily rollup query over events matching ``predicate``. ``further`` adds extra aggregates."""
    return f"""
    SELECT elevator_id, {truncate_utc(unit)} AS bucket, avg(floor_no) AS avg_floor, min(floor_no) AS min_floor,
           max(floor_no) AS max_floor, count(*) AS trip_count, {further}
    FROM elevator_events WHERE {predicate} GROUP BY ALL
    """


FLOOR_ROLLUP_HOURLY = rollup_sql("hour")

FLOOR_ROLLUP_DAILY = rollup_sql("day")

LATEST_ROLLUPS = f"""
SELECT row_number() OVER (ORDER BY bucket DESC, elevator_id)::INT AS rank_no, bucket, elevator_id, avg_floor, trip_count
FROM ({FLOOR_ROLLUP_HOURLY}) QUALIFY rank_no <= 20
"""

REFRESH_ROLLUP_AFTER_CORRECTIONS = f"""
SELECT elevator_id, {truncate_utc("day")} AS bucket, avg(corrected) AS avg_floor, min(corrected) AS min_floor,
       max(corrected) AS max_floor, count(*) AS trip_count, count(new_floor) AS corrected_events,
       avg(floor_no) AS avg_floor_before
FROM (
    SELECT *, coalesce(new_floor, floor_no) AS corrected
    FROM elevator_events LEFT JOIN ({EFFECTIVE_CORRECTIONS}) USING (elevator_id, ts)
)
GROUP BY ALL HAVING count(new_floor) > 0
"""
