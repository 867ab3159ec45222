-- The stored table after nine loads, six hours apart. Each step of the recursion is the whole table after one more
-- load.
WITH RECURSIVE typed AS (
    SELECT *,
        make_timestamptz(query_start_time_ms * 1000) AS query_start_time,
        make_timestamptz(execution_end_time_ms * 1000) AS execution_end_time,
        make_timestamptz(query_end_time_ms * 1000) AS query_end_time
    FROM history_records
),
shown AS (
    SELECT load_no, clock, query_id, status, query_start_time, query_end_time, user_id, warehouse_id, duration, is_final
    FROM (SELECT range AS load_no, TIMESTAMPTZ '2025-04-02 12:00:00+00' + range * INTERVAL 6 HOUR AS clock
        FROM range(1, 10))
    JOIN typed ON seen_at <= clock AND query_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY load_no, query_id ORDER BY seen_at DESC, record_id DESC) = 1
),
tables AS (
    SELECT 0 AS loads, true AS is_row, query_id, status, query_start_time, query_end_time, user_id, warehouse_id,
        duration, is_final
    FROM query_history
    UNION ALL BY NAME
    SELECT 0 AS loads, false AS is_row
    UNION ALL
    (
        WITH next_load AS (
            SELECT DISTINCT loads + 1 AS load_no,
                date_trunc('day', TIMESTAMPTZ '2025-04-02 12:00:00+00' + load_no * INTERVAL 6 HOUR) AS midnight
            FROM tables
            WHERE loads < 9
        ),
        bound AS (
            SELECT load_no, coalesce(
                min(query_start_time) FILTER (
                    status IN ('QUEUED', 'RUNNING') AND query_start_time >= midnight - INTERVAL 3 DAY
                ),
                max(query_start_time),
                midnight - INTERVAL 7 DAY
            ) AS start
            FROM tables JOIN next_load ON load_no = loads + 1
            GROUP BY load_no, midnight
        ),
        fetched AS (
            SELECT * FROM shown JOIN bound USING (load_no) WHERE query_start_time BETWEEN start AND clock
        ),
        stored AS (
            SELECT *, coalesce(
                query_start_time >= date_trunc('day', start) AND query_id IN (SELECT query_id FROM fetched), false
            ) AS matched
            FROM tables JOIN bound ON load_no = loads + 1
        )
        SELECT load_no, is_row, query_id, status, query_start_time, query_end_time, user_id, warehouse_id, duration,
            is_final
        FROM stored WHERE NOT matched
        UNION ALL
        SELECT load_no, true, query_id, status, query_start_time, query_end_time, user_id, warehouse_id, duration,
            is_final
        FROM fetched LEFT JOIN (SELECT query_id FROM stored WHERE matched) USING (query_id)
    )
)
SELECT query_id, status, query_start_time, query_end_time, user_id, warehouse_id, duration, is_final
FROM tables
WHERE loads = 9 AND is_row
