-- The caller's shown records of a 14-day backfill; none if the caller's id is missing or 0.
WITH shown AS (
    SELECT *,
        make_timestamptz(query_start_time_ms * 1000) AS query_start_time,
        make_timestamptz(execution_end_time_ms * 1000) AS execution_end_time,
        make_timestamptz(query_end_time_ms * 1000) AS query_end_time
    FROM history_records
    WHERE query_id IS NOT NULL AND seen_at <= TIMESTAMPTZ '2025-04-04 12:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY seen_at DESC, record_id DESC) = 1
)
SELECT query_id, status, query_start_time, query_end_time, user_id, warehouse_id, duration, user_name,
    executed_as_user_id
FROM shown
WHERE query_start_time BETWEEN TIMESTAMPTZ '2025-03-21 00:00:00+00' AND TIMESTAMPTZ '2025-04-04 12:00:00+00'
    AND user_id = (SELECT nullif(min(user_id), 0) FROM workspace_users WHERE user_name = 'svc-dashboards@corp.example')
