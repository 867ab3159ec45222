-- Totals per warehouse and start day.
SELECT warehouse_id, query_start_time::DATE AS start_day, warehouse_name, count(*) AS queries,
    count(*) FILTER (status = 'FAILED') AS failed,
    count(*) FILTER (status = 'CANCELED') AS canceled,
    count(DISTINCT user_id) AS users,
    (sum(duration) FILTER (duration >= 0))::BIGINT AS total_duration,
    avg(duration) FILTER (duration >= 0) AS avg_duration,
    sum(CASE WHEN regexp_full_match(metrics['read_bytes'], '[0-9]{1,15}')
        THEN metrics['read_bytes']::BIGINT END)::BIGINT
        AS read_bytes
FROM query_history LEFT JOIN warehouses USING (warehouse_id)
WHERE query_start_time IS NOT NULL
GROUP BY ALL
