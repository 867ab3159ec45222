-- The runs of equal status in each query's records.
WITH marked AS (
    SELECT *, row_number() OVER by_query = 1 OR status IS DISTINCT FROM lag(status) OVER by_query AS opens
    FROM (SELECT DISTINCT query_id, seen_at, record_id, status FROM history_records WHERE query_id IS NOT NULL)
    WINDOW by_query AS (PARTITION BY query_id ORDER BY seen_at, record_id)
),
numbered AS (
    SELECT *, (sum(opens::INTEGER) OVER (PARTITION BY query_id ORDER BY seen_at, record_id))::INTEGER AS state_no
    FROM marked
),
runs AS (
    SELECT query_id, state_no, status, min(seen_at) AS valid_from, count(*) AS records
    FROM numbered
    GROUP BY ALL
)
SELECT query_id, state_no, status, valid_from, lead(valid_from) OVER by_query AS valid_to, records,
    coalesce(
        status IN ('QUEUED', 'RUNNING') AND bool_or(status IN ('CANCELED', 'FAILED', 'FINISHED')) OVER by_query, false
    ) AS reopened
FROM runs
WINDOW by_query AS (PARTITION BY query_id ORDER BY state_no)
