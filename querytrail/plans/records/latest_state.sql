-- Each query's most advanced record.
SELECT query_id, record_id, status, is_final, query_start_time_ms, query_end_time_ms, duration,
    count(DISTINCT record_id) OVER (PARTITION BY query_id) AS versions
FROM history_records
WHERE query_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY query_id
    ORDER BY is_final DESC NULLS LAST, query_end_time_ms DESC NULLS LAST, execution_end_time_ms DESC NULLS LAST,
        CASE status WHEN 'QUEUED' THEN 0 WHEN 'RUNNING' THEN 1 ELSE 2 END DESC, duration DESC NULLS LAST,
        record_id DESC
) = 1
