SELECT location, parameter, ts AS silent_from,
       lead(ts) OVER (PARTITION BY location, parameter ORDER BY ts) AS resumed_at,
       (epoch_us(coalesce(resumed_at, TIMESTAMP '2024-01-28 00:00:00')) - epoch_us(ts)) / 1e6
       AS silent_seconds
FROM archive_rows
WHERE is_reading AND ts < TIMESTAMP '2024-01-28 00:00:00'
GROUP BY location, parameter, ts
QUALIFY silent_seconds > 3 * 3600
