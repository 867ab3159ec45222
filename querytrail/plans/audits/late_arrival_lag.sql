-- The lag of each query's first record, and whether a later start had been seen before it.
WITH firsts AS (
    SELECT warehouse_id, seen_at, query_start_time_ms AS start, floor(epoch_us(seen_at) / 1000)::BIGINT - start AS lag
    FROM history_records
    WHERE query_id IS NOT NULL AND query_start_time_ms > 0
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY seen_at, record_id) = 1
),
compared AS (
    SELECT *, max(start) OVER (ORDER BY epoch_us(seen_at) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS frontier
    FROM firsts
)
SELECT warehouse_id, count(*) AS queries, count(*) FILTER (frontier > start) AS overtaken,
    list(lag ORDER BY lag)[(50 * count(*) + 99) // 100] AS lag_p50_ms,
    list(lag ORDER BY lag)[(99 * count(*) + 99) // 100] AS lag_p99_ms,
    max(lag) AS lag_max_ms
FROM compared
GROUP BY ALL
