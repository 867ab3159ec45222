-- The distinct endings of the whole stream, by warehouse and hour.
WITH endings AS (
    SELECT DISTINCT query_id, warehouse_id, make_timestamptz(query_end_time_ms * 1000) AS ended_at, status
    FROM history_records
    WHERE query_id IS NOT NULL AND query_end_time_ms IS NOT NULL AND status IN ('CANCELED', 'FAILED', 'FINISHED')
)
SELECT warehouse_id, date_trunc('hour', ended_at) AS hour_start, count(*) FILTER (status = 'FINISHED') AS finished,
    count(*) FILTER (status = 'FAILED') AS failed, count(*) FILTER (status = 'CANCELED') AS canceled
FROM endings
GROUP BY ALL
