WITH history AS (
    SELECT *, row_number() OVER in_order AS turn, value <> lag(value) OVER in_order AS changed
    FROM archive_rows WHERE is_reading AND isfinite(value)
    WINDOW in_order AS (PARTITION BY location, parameter, ts ORDER BY received_at, row_id)
)
SELECT location, parameter, ts, count(*) AS deliveries, count(*) FILTER (changed) AS changes,
       arg_min(value, turn) AS first_value, arg_max(value, turn) AS last_value,
       max(received_at) FILTER (changed) AS last_changed_at
FROM history
GROUP BY ALL
HAVING changes > 0
