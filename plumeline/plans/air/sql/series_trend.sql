SELECT location, parameter, unit, count(*) AS hours, avg(mean) AS mean_value,
       regr_slope(mean, epoch(hour_start) / 86400) AS slope_per_day,
       CASE WHEN max(mean) - min(mean) > 1e-12 * max(mean)
            THEN regr_r2(mean, epoch(hour_start) / 86400) END AS r_squared
FROM series_hours
GROUP BY ALL
HAVING count(*) >= 48
