-- Each query's most advanced stored row.
SELECT query_id, status, is_final, query_start_time, query_end_time, duration,
    count(*) OVER (PARTITION BY query_id) AS copies
FROM query_history
WHERE query_id IS NOT NULL AND query_start_time IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY query_id
    ORDER BY is_final DESC NULLS LAST, query_end_time DESC NULLS LAST, execution_end_time DESC NULLS LAST,
        CASE status WHEN 'QUEUED' THEN 0 WHEN 'RUNNING' THEN 1 ELSE 2 END DESC, duration DESC NULLS LAST,
        query_start_time DESC, status DESC NULLS LAST
) = 1
