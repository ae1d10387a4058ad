WITH local_hours AS (
    SELECT country, location, parameter, try_cast(date_local[:10] AS DATE) AS local_day,
           try_cast(date_local[12:13] AS INT) AS local_hour, avg(concentration) AS mean
    FROM concentration_rows WHERE country IS NOT NULL AND local_ts IS NOT NULL GROUP BY ALL
)
SELECT country, parameter, isodow(local_day) >= 6 AS weekend, local_hour,
       count(*) AS location_hours, avg(mean) AS mean_concentration
FROM local_hours
GROUP BY ALL
