-- The stored table with its missing queries added and its single stale rows overwritten.
WITH shown AS (
    SELECT *,
        make_timestamptz(query_start_time_ms * 1000) AS query_start_time,
        make_timestamptz(execution_end_time_ms * 1000) AS execution_end_time,
        make_timestamptz(query_end_time_ms * 1000) AS query_end_time
    FROM history_records
    WHERE query_id IS NOT NULL AND seen_at <= TIMESTAMPTZ '2025-04-04 12:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY seen_at DESC, record_id DESC) = 1
),
wanted AS (
    SELECT shown.*, stored.load_tag
    FROM shown LEFT JOIN query_history AS stored USING (query_id)
    QUALIFY count(*) OVER (PARTITION BY query_id) = 1
        AND list_bool_or(list_transform(
            [shown.query_start_time, stored.query_start_time],
            lambda start: start >= TIMESTAMPTZ '2025-03-21 00:00:00+00' AND start < TIMESTAMPTZ '2025-04-02 12:00:00+00'
        ))
        AND (
            stored.status IS DISTINCT FROM shown.status
            OR stored.query_start_time IS DISTINCT FROM shown.query_start_time
            OR stored.query_end_time IS DISTINCT FROM shown.query_end_time
            OR stored.is_final IS DISTINCT FROM shown.is_final
        )
)
SELECT query_id, status, query_start_time, query_end_time, user_id, warehouse_id, duration, is_final, load_tag
FROM query_history ANTI JOIN wanted USING (query_id)
UNION ALL
SELECT query_id, status, query_start_time, query_end_time, user_id, warehouse_id, duration, is_final, load_tag
FROM wanted
