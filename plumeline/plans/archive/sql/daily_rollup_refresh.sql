WITH loads AS (
    SELECT location, parameter, reading_day,
           max(received_at) >= TIMESTAMP '2024-01-27 00:00:00' AS refreshed
    FROM archive_rows GROUP BY ALL
)
SELECT location, parameter, unit, reading_day, count(*) AS readings, avg(value) AS mean_value,
       max(value) AS max_value, refreshed
FROM series_rows JOIN loads USING (location, parameter, reading_day)
GROUP BY ALL
