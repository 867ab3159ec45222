-- The stored table after a load that adds two columns and replaces one.
WITH shown AS (
    SELECT *,
        make_timestamptz(query_start_time_ms * 1000) AS query_start_time,
        make_timestamptz(execution_end_time_ms * 1000) AS execution_end_time,
        make_timestamptz(query_end_time_ms * 1000) AS query_end_time
    FROM history_records
    WHERE query_id IS NOT NULL AND seen_at <= TIMESTAMPTZ '2025-04-04 12:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY query_id ORDER BY seen_at DESC, record_id DESC) = 1
),
bound AS (
    SELECT TIMESTAMPTZ '2025-04-01 00:00:00+00' AS start
),
fetched AS (
    SELECT *
    FROM shown
    WHERE query_start_time BETWEEN (SELECT start FROM bound) AND TIMESTAMPTZ '2025-04-04 12:00:00+00'
),
stored AS (
    SELECT *, coalesce(
        query_start_time >= (SELECT date_trunc('day', start) FROM bound)
            AND query_id IN (SELECT query_id FROM fetched),
        false
    ) AS matched
    FROM query_history
)
SELECT query_id, status, query_start_time, duration, statement_type, load_tag, NULL::DOUBLE AS duration_s,
    NULL::BOOLEAN AS is_slow
FROM stored WHERE NOT matched
UNION ALL
SELECT query_id, status, query_start_time, duration, coalesce(statement_type, 'OTHER'), load_tag,
    duration / 1000, duration >= 60000
FROM fetched LEFT JOIN (SELECT query_id, load_tag FROM stored WHERE matched) USING (query_id)
