-- Derives each warehouse's periods of uptime anew under every setting.
WITH options AS (
    SELECT warehouse_id, if(auto_stop_mins >= 0, auto_stop_mins, 10) AS current_mins,
        CASE WHEN isfinite(units_per_hour) AND units_per_hour > 0 THEN units_per_hour END AS rate,
        unnest(list_distinct([1, 5, 10, 30, current_mins])) AS option_mins
    FROM warehouses
),
spans AS (
    SELECT options.*, query_start_time AS starts,
        greatest(query_start_time, query_end_time) + option_mins * INTERVAL 1 MINUTE AS ends
    FROM query_history JOIN options USING (warehouse_id)
    WHERE query_start_time IS NOT NULL
),
marked AS (
    SELECT *, coalesce(starts > max(ends) OVER earlier, true) AS opens
    FROM spans
    WINDOW earlier AS (
        PARTITION BY warehouse_id, option_mins ORDER BY epoch_us(starts)
        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
),
periods AS (
    SELECT warehouse_id, option_mins, current_mins, rate, period, epoch_us(max(ends)) - epoch_us(min(starts)) AS micros
    FROM (
        SELECT *, sum(opens::INTEGER) OVER (PARTITION BY warehouse_id, option_mins ORDER BY starts) AS period
        FROM marked
    )
    GROUP BY ALL
)
SELECT warehouse_id, option_mins, option_mins = current_mins AS is_current, count(*) AS cold_starts,
    sum(micros) / 3600000000 AS up_hours, sum(micros * rate) / 3600000000 AS units
FROM periods
GROUP BY ALL
