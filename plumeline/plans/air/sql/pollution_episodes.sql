WITH high AS (
    SELECT *, hour_start - to_hours(row_number() OVER (
        PARTITION BY location, parameter, unit ORDER BY hour_start)) AS stretch
    FROM series_hours JOIN parameter_units USING (parameter, unit)
    WHERE mean > hourly_limit
)
SELECT location, parameter, unit, min(hour_start) AS episode_start,
       max(hour_start) + INTERVAL 1 HOUR AS episode_end, count(*)::INT AS hours,
       max(mean) AS peak_value, avg(mean) AS mean_value
FROM high
GROUP BY location, parameter, unit, stretch
HAVING count(*) >= 3
