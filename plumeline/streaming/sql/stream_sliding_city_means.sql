SELECT country, city, parameter, hour_start - to_hours(back) AS window_start, count(*) AS messages,
       avg(value * ugm3_factor) AS mean_concentration, max(value * ugm3_factor) AS max_concentration
FROM (
    SELECT country, city, parameter, unit, hour_start, value, unnest(range(24)) AS back
    FROM usable_messages
)
JOIN parameter_units USING (parameter, unit)
WHERE country IS NOT NULL AND city IS NOT NULL
GROUP BY ALL
