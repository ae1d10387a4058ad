WITH grid AS (
    SELECT location, parameter, unit,
           unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
    FROM series_hours GROUP BY location, parameter, unit
), framed AS (
    SELECT *, epoch(hour_start) / 3600 AS x,
           max(if(mean IS NULL, NULL, [x, mean])) OVER (
               PARTITION BY location, parameter, unit ORDER BY hour_start) AS a,
           min(if(mean IS NULL, NULL, [x, mean])) OVER (
               PARTITION BY location, parameter, unit ORDER BY hour_start DESC) AS b
    FROM grid LEFT JOIN series_hours USING (location, parameter, unit, hour_start)
)
SELECT location, parameter, unit, hour_start,
       coalesce(mean, CASE WHEN b[1] - a[1] <= 4
                           THEN a[2] + (b[2] - a[2]) * (x - a[1]) / (b[1] - a[1]) END) AS value,
       CASE WHEN mean IS NOT NULL THEN 'observed'
            WHEN value IS NOT NULL THEN 'interpolated'
            ELSE 'missing' END AS origin
FROM framed
