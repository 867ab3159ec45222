-- Each warehouse's resume point, and its shown records on either side of it.
WITH shown AS (
    SELECT *,
        make_timestamptz(query_start_time_ms * 1000) AS query_start_time,
        make_timestamptz(execution_end_time_ms * 1000) AS execution_end_time,
        make_timestamptz(query_end_time_ms * 1000) AS query_end_time
    FROM history_records
    WHERE query_id IS NOT NULL AND seen_at <= TIMESTAMPTZ '2025-04-04 12:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY seen_at DESC, record_id DESC) = 1
),
points AS (
    SELECT warehouse_id, coalesce(
        min(query_start_time) FILTER (
            status IN ('QUEUED', 'RUNNING') AND query_start_time >= TIMESTAMPTZ '2025-04-01 00:00:00+00'
        ),
        max(query_start_time),
        TIMESTAMPTZ '2025-03-28 00:00:00+00'
    ) AS resume_at
    FROM (SELECT * FROM query_history UNION ALL BY NAME SELECT warehouse_id FROM shown)
    WHERE warehouse_id IS NOT NULL
    GROUP BY warehouse_id
),
records AS (
    SELECT warehouse_id, query_start_time AS start,
        query_start_time <= TIMESTAMPTZ '2025-04-04 12:00:00+00' AS has_started,
        NOT EXISTS (SELECT 1 FROM query_history WHERE query_history.query_id = shown.query_id) AS missing
    FROM shown
)
SELECT warehouse_id, resume_at,
    count(*) FILTER (start >= resume_at AND has_started) AS to_fetch,
    count(*) FILTER (start >= resume_at AND has_started AND missing) AS missing_reached,
    count(*) FILTER (start < resume_at AND missing) AS missing_skipped
FROM points LEFT JOIN records USING (warehouse_id)
GROUP BY ALL
