WITH delays AS (
    SELECT country, (epoch_us(received_at) - epoch_us(ts)) / 1e6 AS delay
    FROM archive_rows WHERE is_reading
    QUALIFY row_number() OVER (
        PARTITION BY location, parameter, ts ORDER BY received_at, row_id) = 1
)
SELECT country, count(*) AS readings, quantile_cont(delay, 0.5) AS p50_seconds,
       quantile_cont(delay, 0.95) AS p95_seconds, quantile_cont(delay, 0.99) AS p99_seconds,
       max(delay) AS max_seconds, count(*) FILTER (delay > 3600) AS beyond_lookback
FROM delays
GROUP BY ALL
