-- Cuts queries at the full hours of March. Busy time is that between two cut points with a query in flight.
WITH pieces AS (
    SELECT warehouse_id, hour_start,
        epoch_us(greatest(query_start_time, hour_start)) // 1000 AS starts,
        epoch_us(least(query_end_time, hour_start + INTERVAL 1 HOUR)) // 1000 AS ends
    FROM range(TIMESTAMPTZ '2025-03-01 00:00:00+00', TIMESTAMPTZ '2025-04-01 00:00:00+00', INTERVAL 1 HOUR)
        AS hours(hour_start)
    JOIN query_history ON query_start_time < hour_start + INTERVAL 1 HOUR AND query_end_time > hour_start
    WHERE warehouse_id IS NOT NULL AND ends > starts
),
points AS (
    SELECT warehouse_id, hour_start, unnest([starts, ends]) AS point, unnest([1, -1]) AS step
    FROM pieces
),
stretches AS (
    SELECT *, sum(step) OVER by_hour AS in_flight, lead(point) OVER by_hour - point AS length
    FROM points
    WINDOW by_hour AS (PARTITION BY warehouse_id, hour_start ORDER BY point ROWS UNBOUNDED PRECEDING)
)
SELECT warehouse_id, hour_start, count(*) // 2 AS queries, sum(in_flight * length)::BIGINT AS query_ms,
    (sum(length) FILTER (in_flight > 0))::BIGINT AS busy_ms
FROM stretches
GROUP BY ALL
