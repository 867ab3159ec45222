-- A 30-day backfill, summarized by start day and status.
WITH shown AS (
    SELECT *,
        make_timestamptz(query_start_time_ms * 1000) AS query_start_time,
        make_timestamptz(execution_end_time_ms * 1000) AS execution_end_time,
        make_timestamptz(query_end_time_ms * 1000) AS query_end_time
    FROM history_records
    WHERE query_id IS NOT NULL AND seen_at <= TIMESTAMPTZ '2025-04-04 12:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY seen_at DESC, record_id DESC) = 1
)
SELECT query_start_time::DATE AS start_day, status, count(*) AS queries, count(metrics) AS with_metrics,
    min(query_start_time) AS first_start, max(query_start_time) AS last_start
FROM shown
WHERE query_start_time BETWEEN TIMESTAMPTZ '2025-03-05 00:00:00+00' AND TIMESTAMPTZ '2025-04-04 12:00:00+00'
GROUP BY ALL
