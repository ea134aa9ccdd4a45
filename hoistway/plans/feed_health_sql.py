"""DuckDB reference queries for the feed health reports."""

from hoistway.plans.shared_sql import SUCCESSFUL_POLLS, FLOOR_RECORDS

_POLLS = "(SELECT DISTINCT *, coalesce(http_status BETWEEN 200 AND 299, false) AS ok FROM api_polls)"

POLL_HEALTH = f"""
SELECT source_name, feed, count(*) AS attempts, count(*) FILTER (ok) AS successes,
       count(*) FILTER (http_status IN (401, 403, 404)) AS permanent_failures,
       count(*) FILTER (http_status IS NULL OR http_status IN (429, 500, 502, 503, 504)) AS transient_failures,
       count(*) FILTER (NOT ok AND http_status NOT IN (401, 403, 404, 429, 500, 502, 503, 504)) AS other_failures,
       max(fetched_at) FILTER (ok) AS last_success
FROM {_POLLS} GROUP BY ALL
"""

POLL_LATENCY_HISTOGRAM = f"""
SELECT source_name, feed, upper_bound, count(*) FILTER (duration_s <= upper_bound::DOUBLE) AS polls_within,
       count(*) AS poll_count, sum(duration_s) AS duration_sum
FROM (
    SELECT *, unnest(['0.1', '0.5', '1', '2.5', '5', if(feed = 'floor', '10', '15'), '30', '+Inf']) AS upper_bound
    FROM {_POLLS} WHERE duration_s IS NOT NULL
)
GROUP BY ALL
"""

SOURCE_OUTAGES = f"""
WITH polls AS (SELECT *, if(feed IN ('floor', 'weather'), feed, 'controller') AS poller FROM {_POLLS}),
runs AS (
    SELECT *, count(*) FILTER (ok) OVER in_order AS run, lead(fetched_at) OVER in_order AS next_at
    FROM polls WINDOW in_order AS (PARTITION BY source_name, poller ORDER BY fetched_at, poll_id)
)
SELECT source_name, poller, first(poll_id ORDER BY fetched_at, poll_id) AS first_poll_id,
       min(fetched_at) AS started_at, list(fetched_at ORDER BY fetched_at)[5] AS tripped_at,
       max(fetched_at) AS last_failure_at, count(*) AS failures,
       last(next_at ORDER BY fetched_at, poll_id) AS recovered_at
FROM runs WHERE NOT ok GROUP BY source_name, poller, run HAVING count(*) >= 5
"""

FLOOR_POLL_REPORT = f"""
WITH per_poll AS (
    SELECT source_name, poll_id, count(floor_no) AS found, count(floor_no) FILTER (elevator_id IS NULL) AS unknown,
           count(elevator_id) FILTER (floor_no NOT BETWEEN 0 AND 100) AS impossible,
           count(elevator_id) FILTER (floor_no BETWEEN 0 AND 100) AS taken
    FROM ({SUCCESSFUL_POLLS}) LEFT JOIN ({FLOOR_RECORDS}) USING (source_name, poll_id)
    LEFT JOIN elevators USING (elevator_name)
    WHERE feed = 'floor' GROUP BY ALL
)
SELECT source_name, count(*) AS polls, sum(found)::BIGINT AS records, sum(unknown)::BIGINT AS dead_letters,
       sum(impossible)::BIGINT AS out_of_range, sum(taken)::BIGINT AS accepted,
       count(*) FILTER (found > 0 AND taken = 0) AS refused_polls
FROM per_poll GROUP BY ALL
"""

UNREADABLE_BODIES = f"""
SELECT source_name, feed, count(*) AS successes, count(*) FILTER (json_valid(body) IS NOT TRUE) AS unreadable,
       max(fetched_at) FILTER (json_valid(body) IS NOT TRUE) AS last_unreadable
FROM {_POLLS} WHERE ok GROUP BY ALL
"""
