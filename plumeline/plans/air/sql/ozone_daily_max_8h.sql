WITH ozone AS (
    SELECT location, hour_start, avg(concentration) AS mean, unnest(range(8)) AS ahead
    FROM concentration_rows WHERE parameter = 'o3' GROUP BY location, hour_start
), windows AS (
    SELECT location, hour_start + to_hours(ahead) AS last_hour, avg(mean) AS mean
    FROM ozone GROUP BY ALL HAVING count(*) >= 6
)
SELECT location, last_hour::DATE AS reading_day, count(*)::INT AS valid_windows, max(mean) AS max_8h
FROM windows
GROUP BY ALL
