-- The mean of each series and UTC hour.
SELECT location, parameter, unit, hour_start, avg(value) AS mean FROM series_rows GROUP BY ALL
