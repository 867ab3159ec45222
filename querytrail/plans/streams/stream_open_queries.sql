-- The queries whose most recently published record is open.
SELECT query_id, status, warehouse_id, min(seen_at) OVER by_query AS first_seen, seen_at AS last_seen,
    coalesce(bool_or(status IN ('CANCELED', 'FAILED', 'FINISHED')) OVER by_query, false) AS reopened,
    seen_at < (SELECT max(seen_at) FROM history_records) - INTERVAL 3 DAY AS silent
FROM history_records
WHERE query_id IS NOT NULL
WINDOW by_query AS (PARTITION BY query_id)
QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY seen_at DESC, record_id DESC) = 1
    AND status IN ('QUEUED', 'RUNNING')
