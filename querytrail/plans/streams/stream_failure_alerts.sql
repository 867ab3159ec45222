-- The distinct endings of the whole stream, each counted in its four windows.
WITH endings AS (
    SELECT DISTINCT query_id, warehouse_id, make_timestamptz(query_end_time_ms * 1000) AS ended_at, status
    FROM history_records
    WHERE query_id IS NOT NULL AND query_end_time_ms IS NOT NULL AND status IN ('CANCELED', 'FAILED', 'FINISHED')
)
SELECT warehouse_id, time_bucket(INTERVAL 15 MINUTE, ended_at) - back * INTERVAL 15 MINUTE AS window_start,
    window_start + INTERVAL 1 HOUR AS window_end, count(*) AS ended, count(*) FILTER (status = 'FAILED') AS failed
FROM (SELECT *, unnest([0, 1, 2, 3]) AS back FROM endings WHERE warehouse_id IS NOT NULL)
GROUP BY warehouse_id, window_start
HAVING failed >= 2 AND 4 * failed >= ended
