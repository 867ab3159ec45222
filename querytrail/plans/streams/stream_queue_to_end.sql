-- Joins each queued record to the endings of its query in the next ten minutes.
SELECT queued.record_id, queued.query_id, queued.warehouse_id, queued.seen_at AS queued_at,
    min(ended.seen_at) AS ended_at, first(ended.status ORDER BY ended.seen_at, ended.record_id) AS end_status
FROM history_records AS queued
LEFT JOIN (SELECT * FROM history_records WHERE status IN ('CANCELED', 'FAILED', 'FINISHED')) AS ended
    ON ended.query_id = queued.query_id AND ended.seen_at BETWEEN queued.seen_at AND queued.seen_at + INTERVAL 10 MINUTE
WHERE queued.query_id IS NOT NULL AND queued.status = 'QUEUED'
GROUP BY ALL
