-- The summary made from scratch, after the batch has replaced the rows of its queries.
WITH shown AS (
    SELECT *,
        make_timestamptz(query_start_time_ms * 1000) AS query_start_time,
        make_timestamptz(execution_end_time_ms * 1000) AS execution_end_time,
        make_timestamptz(query_end_time_ms * 1000) AS query_end_time
    FROM history_records
    WHERE query_id IS NOT NULL AND query_start_time_ms IS NOT NULL AND seen_at > TIMESTAMPTZ '2025-04-02 12:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY seen_at DESC, record_id DESC) = 1
)
SELECT query_start_time::DATE AS start_day, warehouse_id, status, count(*) AS queries,
    coalesce(sum(duration), 0)::BIGINT AS total_duration
FROM (SELECT * FROM query_history ANTI JOIN shown USING (query_id) UNION ALL BY NAME SELECT * FROM shown)
WHERE query_start_time IS NOT NULL
GROUP BY ALL
