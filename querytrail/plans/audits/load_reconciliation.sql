-- The queries on which the stored table and the source disagree.
WITH shown AS (
    SELECT *,
        make_timestamptz(query_start_time_ms * 1000) AS query_start_time,
        make_timestamptz(execution_end_time_ms * 1000) AS execution_end_time,
        make_timestamptz(query_end_time_ms * 1000) AS query_end_time
    FROM history_records
    WHERE query_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY seen_at DESC, record_id DESC) = 1
),
considered AS (
    SELECT DISTINCT query_id
    FROM (SELECT query_id, query_start_time FROM shown UNION ALL SELECT query_id, query_start_time FROM query_history)
    WHERE query_id IS NOT NULL
        AND query_start_time >= TIMESTAMPTZ '2025-03-21 00:00:00+00'
        AND query_start_time < TIMESTAMPTZ '2025-04-02 12:00:00+00'
),
compared AS (
    SELECT considered.query_id, count(stored.query_id) AS stored_rows, count(shown.query_id) > 0 AS in_source,
        any_value(shown.status) AS source_status,
        bool_or(
            stored.status IS DISTINCT FROM shown.status
            OR stored.query_start_time IS DISTINCT FROM shown.query_start_time
            OR stored.query_end_time IS DISTINCT FROM shown.query_end_time
            OR stored.is_final IS DISTINCT FROM shown.is_final
        ) AS differs
    FROM considered
    LEFT JOIN shown ON shown.query_id = considered.query_id
    LEFT JOIN query_history AS stored ON stored.query_id = considered.query_id
    GROUP BY ALL
)
SELECT query_id,
    CASE
        WHEN stored_rows = 0 THEN 'missing'
        WHEN NOT in_source THEN 'not_in_source'
        WHEN stored_rows > 1 THEN 'doubled'
        WHEN differs THEN 'stale'
    END AS finding,
    stored_rows, source_status
FROM compared
WHERE finding IS NOT NULL
