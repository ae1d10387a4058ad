WITH days AS (
    SELECT location, parameter, unit, hour_start::DATE AS day, avg(mean) AS mean
    FROM series_hours GROUP BY ALL HAVING count(*) >= 18
)
SELECT location, parameter, unit, count(*) AS valid_days,
       count(*) FILTER (mean > daily_limit) AS exceedance_days,
       min(day) FILTER (mean > daily_limit) AS first_exceedance,
       avg(mean) AS period_mean, quantile_cont(mean, 0.98) AS p98
FROM days JOIN parameter_units USING (parameter, unit)
WHERE daily_limit IS NOT NULL
GROUP BY ALL
