WITH hourly AS (
    SELECT location, parameter, hour_start, avg(concentration) AS mean
    FROM concentration_rows GROUP BY ALL
)
SELECT location, a.parameter AS parameter_a, b.parameter AS parameter_b, count(*) AS hours,
       CASE WHEN max(a.mean) - min(a.mean) > 1e-12 * max(a.mean)
             AND max(b.mean) - min(b.mean) > 1e-12 * max(b.mean)
            THEN corr(a.mean, b.mean) END AS correlation
FROM hourly a JOIN hourly b USING (location, hour_start)
WHERE a.parameter < b.parameter
GROUP BY ALL
HAVING count(*) >= 24
