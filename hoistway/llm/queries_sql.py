"""Straightforward DuckDB SQL reference queries for the filter audit and shard assignment."""

FILTER_INTERACTIONS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words
    FROM documents
), tested AS (
    SELECT doc_id, part,
           concat(if(len(words) < 100, 'A', ''), if(100 * len(list_distinct(words)) < 80 * len(words), 'B', ''),
                  if(100 * len(regexp_extract_all(body, '[A-Z]')) > 10 * length(body), 'C', ''),
                  if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
                  if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS failed
    FROM texts
), orders AS (
    WITH RECURSIVE started(filter_order) AS (
        SELECT '' UNION ALL
        SELECT filter_order || letter FROM started, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
        WHERE NOT contains(filter_order, letter)
    )
    SELECT filter_order, unnest(range(1, 6))::INT AS step FROM started WHERE length(filter_order) = 5
), steps AS (
    SELECT part, filter_order, step, count(*) FILTER (first_failure > step) AS kept,
           count(*) FILTER (first_failure = step) AS removed,
           count(*) FILTER (first_failure < step AND contains(failed, filter_order[step])) AS redundant,
           count(*) FILTER (failed = filter_order[step]) AS unique_fails,
           count(*) FILTER (first_failure = step AND quality = 1) AS good_lost,
           count(*) FILTER (first_failure = step AND toxic = 1) AS toxic_lost
    FROM (
        SELECT *, strpos(translate(filter_order, failed, '!!!!!') || '!', '!') AS first_failure
        FROM tested LEFT JOIN labels USING (doc_id), orders
    )
    GROUP BY part, filter_order, step
)
SELECT *, (sum(removed) OVER (PARTITION BY part, filter_order[step]))::BIGINT AS shapley FROM steps
"""

SHARD_ASSIGNMENTS = """
WITH sized AS (
    SELECT doc_id, coalesce(strlen(text), 0) + 8 AS size FROM documents
), cut AS (
    SELECT *, ((2 * sum(size) OVER (ORDER BY doc_id) - size) * 24 // (2 * sum(size) OVER ()))::INT AS shard FROM sized
)
SELECT *, row_number() OVER (PARTITION BY shard ORDER BY doc_id) - 1 AS slot FROM cut
"""
