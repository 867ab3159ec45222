-- Counts the queries in flight at every start instant directly.
WITH flights AS (
    SELECT warehouse_id, query_start_time AS starts, query_end_time AS ends
    FROM query_history
    WHERE warehouse_id IS NOT NULL AND query_end_time > query_start_time
),
levels AS (
    SELECT instants.*, count(*) AS in_flight
    FROM (SELECT warehouse_id, starts AS instant, count(*) AS started FROM flights GROUP BY ALL) AS instants
    JOIN flights ON flights.warehouse_id = instants.warehouse_id AND starts <= instant AND instant < ends
    GROUP BY ALL
)
SELECT warehouse_id, instant::DATE AS start_day, sum(started)::BIGINT AS started, max(in_flight) AS peak,
    first(instant ORDER BY in_flight DESC, instant) AS peak_at
FROM levels
GROUP BY ALL
