-- Every metrics entry by statement type and key.
WITH entries AS (
    SELECT statement_type, unnest(map_keys(metrics)) AS metric, unnest(map_values(metrics)) AS text
    FROM query_history
),
numbers AS (
    SELECT *, CASE WHEN regexp_full_match(text, '-?[0-9]{1,15}(\.[0-9]+)?') THEN text::DOUBLE END AS number
    FROM entries
)
SELECT statement_type, metric, count(*) AS entries, count(number) AS numeric_entries,
    min(number) AS min_value, max(number) AS max_value, avg(number) AS avg_value
FROM numbers
GROUP BY ALL
