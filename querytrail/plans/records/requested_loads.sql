-- Validates each request, then tests every shown record against it.
WITH shown AS (
    SELECT *,
        make_timestamptz(query_start_time_ms * 1000) AS query_start_time,
        make_timestamptz(execution_end_time_ms * 1000) AS execution_end_time,
        make_timestamptz(query_end_time_ms * 1000) AS query_end_time
    FROM history_records
    WHERE query_id IS NOT NULL AND seen_at <= TIMESTAMPTZ '2025-04-04 12:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY seen_at DESC, record_id DESC) = 1
),
resolved AS (
    SELECT request_id, warehouse_ids, if(only_current_user, [caller_id], user_ids) AS wanted_users,
        CASE
            WHEN NOT incremental_load THEN start_time
            WHEN regexp_full_match(backfill_period, '[0-9]{1,4} (hour|day)s?')
                THEN TIMESTAMPTZ '2025-04-04 00:00:00+00' - backfill_period::INTERVAL
        END AS first_start,
        if(NOT incremental_load, end_time, TIMESTAMPTZ '2025-04-04 12:00:00+00') AS last_start,
        CASE
            WHEN (catalog_name <> '' AND schema_name <> '' AND table_name <> '') IS NOT TRUE THEN 'no_name'
            WHEN only_current_user AND coalesce(caller_id, 0) = 0 THEN 'no_user'
            WHEN first_start IS NULL OR last_start IS NULL THEN 'no_range'
            ELSE 'ok'
        END AS outcome
    FROM load_requests
),
counted AS (
    SELECT request_id, outcome, CASE WHEN outcome = 'ok' THEN count(query_id) FILTER (
        (coalesce(len(wanted_users), 0) = 0 OR list_contains(wanted_users, user_id))
        AND (coalesce(len(warehouse_ids), 0) = 0 OR list_contains(warehouse_ids, warehouse_id))
    ) END AS queries
    FROM resolved LEFT JOIN shown ON query_start_time BETWEEN first_start AND last_start
    GROUP BY request_id, outcome
)
SELECT request_id, outcome, queries, (queries + 999) // 1000 AS pages
FROM counted
