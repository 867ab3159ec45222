-- Merges each warehouse's overlapping or touching spans in one pass over its starts.
WITH spans AS (
    SELECT warehouse_id, user_id, query_start_time AS starts,
        greatest(query_start_time, query_end_time)
            + if(auto_stop_mins >= 0, auto_stop_mins, 10) * INTERVAL 1 MINUTE AS ends
    FROM query_history LEFT JOIN warehouses USING (warehouse_id)
    WHERE warehouse_id IS NOT NULL AND query_start_time IS NOT NULL
),
marked AS (
    SELECT *, coalesce(starts > max(ends) OVER earlier, true) AS opens
    FROM spans
    WINDOW earlier AS (
        PARTITION BY warehouse_id ORDER BY epoch_us(starts) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
)
SELECT warehouse_id, min(starts) AS up_from, max(ends) AS up_until, count(*) AS queries,
    count(DISTINCT user_id) AS users
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY warehouse_id ORDER BY starts) AS period FROM marked)
GROUP BY warehouse_id, period
