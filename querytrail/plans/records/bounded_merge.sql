-- A merge bounded at March 28 of the latest record of every query that has a start.
WITH shown AS (
    SELECT *,
        make_timestamptz(query_start_time_ms * 1000) AS query_start_time,
        make_timestamptz(execution_end_time_ms * 1000) AS execution_end_time,
        make_timestamptz(query_end_time_ms * 1000) AS query_end_time
    FROM history_records
    WHERE query_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY seen_at DESC, record_id DESC) = 1
),
batch AS (
    SELECT * FROM shown WHERE query_start_time IS NOT NULL
),
stored AS (
    SELECT *, coalesce(
        query_start_time >= TIMESTAMPTZ '2025-03-28 00:00:00+00' AND query_id IN (SELECT query_id FROM batch), false
    ) AS matched
    FROM query_history
)
SELECT 'kept' AS merge_action, query_id, status, query_start_time, query_end_time, error_message, load_tag
FROM stored WHERE NOT matched
UNION ALL
SELECT if(matched, 'updated', 'inserted'), query_id, status, query_start_time, query_end_time, error_message, load_tag
FROM batch LEFT JOIN (SELECT query_id, load_tag, matched FROM stored WHERE matched) USING (query_id)
