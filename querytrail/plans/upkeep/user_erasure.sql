-- Every row, without the personal columns of accounts that are unlisted or inactive.
WITH active AS (
    SELECT user_id FROM workspace_users WHERE is_active IS NOT false
),
judged AS (
    SELECT *,
        user_id IS NULL OR user_id IN (SELECT user_id FROM active) AS user_stays,
        executed_as_user_id IS NULL OR executed_as_user_id IN (SELECT user_id FROM active) AS owner_stays
    FROM query_history
)
SELECT query_id, status, if(user_stays, query_text, NULL) AS query_text, query_start_time,
    if(user_stays, user_id, NULL) AS user_id, if(user_stays, user_name, NULL) AS user_name,
    if(user_stays, spark_ui_url, NULL) AS spark_ui_url, warehouse_id,
    if(user_stays, error_message, NULL) AS error_message, duration,
    if(owner_stays, executed_as_user_id, NULL) AS executed_as_user_id,
    if(owner_stays, executed_as_user_name, NULL) AS executed_as_user_name,
    metrics['read_bytes'] AS read_bytes, load_tag
FROM judged
