-- The rows that break each of the ten rules.
WITH counted AS (
    SELECT count(*) AS checked,
        count(*) FILTER (query_id IS NULL) AS no_query_id,
        count(*) FILTER (query_start_time IS NULL) AS no_start,
        count(*) FILTER (query_id IS NOT NULL AND copies > 1) AS doubled_id,
        count(*) FILTER (
            status IS NULL OR status NOT IN ('QUEUED', 'RUNNING', 'CANCELED', 'FAILED', 'FINISHED')
        ) AS unknown_status,
        count(*) FILTER (statement_type NOT IN (
            'OTHER', 'ALTER', 'ANALYZE', 'COPY', 'CREATE', 'DELETE', 'DESCRIBE', 'DROP', 'EXPLAIN', 'GRANT',
            'INSERT', 'MERGE', 'OPTIMIZE', 'REFRESH', 'REPLACE', 'REVOKE', 'SELECT', 'SET', 'SHOW',
            'TRUNCATE', 'UPDATE', 'USE'
        )) AS unknown_statement_type,
        count(*) FILTER (plans_state NOT IN (
            'EXISTS', 'EMPTY', 'UNKNOWN', 'IGNORED_SMALL_DURATION', 'IGNORED_LARGE_PLANS_SIZE',
            'IGNORED_SPARK_PLAN_TYPE'
        )) AS unknown_plans_state,
        count(*) FILTER (query_end_time < query_start_time) AS end_before_start,
        count(*) FILTER (status IN ('CANCELED', 'FAILED', 'FINISHED') AND is_final IS NOT TRUE) AS ended_not_final,
        count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM workspace_users)) AS unknown_user,
        count(warehouse_id) FILTER (warehouse_id NOT IN (SELECT warehouse_id FROM warehouses)) AS unknown_warehouse
    FROM (SELECT *, count(*) OVER (PARTITION BY query_id) AS copies FROM query_history)
)
SELECT rule_name, violations, checked
FROM (UNPIVOT counted ON COLUMNS(* EXCLUDE checked) INTO NAME rule_name VALUE violations)
