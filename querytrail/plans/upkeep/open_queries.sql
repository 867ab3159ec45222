-- The open rows with their age.
SELECT query_id, status, query_start_time, user_id, warehouse_id,
    query_start_time >= TIMESTAMPTZ '2025-04-01 00:00:00+00' AS in_lookback,
    floor((epoch_us(TIMESTAMPTZ '2025-04-04 12:00:00+00') - epoch_us(query_start_time)) / 60000000)::BIGINT
        AS age_minutes
FROM query_history
WHERE status IN ('QUEUED', 'RUNNING') AND query_start_time IS NOT NULL
