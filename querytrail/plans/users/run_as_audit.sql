-- The pairs of differing submitter and executing account.
SELECT history.user_id, executed_as_user_id, count(*) AS queries,
    count(*) FILTER (statement_type IN (
        'ALTER', 'COPY', 'CREATE', 'DELETE', 'DROP', 'GRANT', 'INSERT', 'MERGE', 'REPLACE', 'REVOKE', 'TRUNCATE',
        'UPDATE'
    )) AS changes,
    min(query_start_time) AS first_start, max(query_start_time) AS last_start,
    CASE WHEN account.user_id IS NULL THEN 'unlisted' WHEN account.is_active THEN 'active' ELSE 'inactive' END
        AS credential_state,
    runner.team = account.team AS same_team
FROM query_history AS history
LEFT JOIN workspace_users AS runner ON runner.user_id = history.user_id
LEFT JOIN workspace_users AS account ON account.user_id = executed_as_user_id
WHERE history.user_id <> executed_as_user_id
GROUP BY ALL
