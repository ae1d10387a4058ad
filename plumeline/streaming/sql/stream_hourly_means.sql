SELECT location, parameter, unit, hour_start, count(*) AS readings, avg(value) AS mean_value,
       min(value) AS min_value, max(value) AS max_value
FROM (SELECT DISTINCT location, parameter, unit, ts, hour_start, value FROM usable_messages)
GROUP BY ALL
