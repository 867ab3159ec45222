-- The rows that are open beyond the lookback, overwritten where the shown record has ended.
WITH shown AS (
    SELECT *,
        make_timestamptz(query_start_time_ms * 1000) AS query_start_time,
        make_timestamptz(execution_end_time_ms * 1000) AS execution_end_time,
        make_timestamptz(query_end_time_ms * 1000) AS query_end_time
    FROM history_records
    WHERE query_id IS NOT NULL AND seen_at <= TIMESTAMPTZ '2025-04-04 12:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY seen_at DESC, record_id DESC) = 1
),
ended AS (
    SELECT * FROM shown WHERE status IN ('CANCELED', 'FAILED', 'FINISHED')
)
SELECT stuck.query_id, ended.query_id IS NOT NULL AS refreshed, stuck.status AS old_status,
    if(refreshed, ended.status, stuck.status) AS status,
    if(refreshed, ended.query_start_time, stuck.query_start_time) AS query_start_time,
    if(refreshed, ended.query_end_time, stuck.query_end_time) AS query_end_time,
    if(refreshed, ended.duration, stuck.duration) AS duration
FROM query_history AS stuck LEFT JOIN ended ON ended.query_id = stuck.query_id
WHERE stuck.status IN ('QUEUED', 'RUNNING') AND stuck.query_start_time < TIMESTAMPTZ '2025-04-01 00:00:00+00'
