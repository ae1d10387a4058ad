WITH clocked AS (
    SELECT *, try_cast(date_local[:10] AS DATE) AS local_day, date_local[12:13] AS local_hour,
           count(*) OVER (PARTITION BY location, parameter, unit, date_local[:13]) AS in_hour
    FROM series_rows WHERE local_ts IS NOT NULL
)
SELECT location, parameter, unit, local_day, count(*) AS readings,
       count(DISTINCT local_hour)::INT AS hours, hours >= 18 AS complete,
       sum(value / in_hour) / hours AS mean_value, min(value) AS min_value, max(value) AS max_value,
       first(ts ORDER BY value DESC, ts) AS peak_ts
FROM clocked
GROUP BY location, parameter, unit, local_day
