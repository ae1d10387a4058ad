WITH levels AS (
    SELECT country, city, location, parameter, reading_day - DATE '2024-01-01' AS day,
           avg(ln(1 + concentration)) AS level
    FROM concentration_rows WHERE country IS NOT NULL AND city NOT IN ('', 'N/A') GROUP BY ALL
), unbiased AS (
    SELECT * REPLACE (level - avg(excess) OVER (PARTITION BY country, city, location, parameter)
                      AS level)
    FROM (SELECT *, level - avg(level) OVER (PARTITION BY country, city, parameter, day) AS excess
          FROM levels)
), gaps AS (
    SELECT country, city, own.location, parameter, day, count(*) AS others,
           own.level - least(greatest(own.level, quantile_disc(other.level, 0.5)),
                             -quantile_disc(-other.level, 0.5)) AS gap
    FROM unbiased own JOIN unbiased other USING (country, city, parameter, day)
    WHERE own.location <> other.location
    GROUP BY country, city, own.location, parameter, day, own.level
), trends AS (
    SELECT country, city, location, parameter, least_others, count(*) AS days,
           exp(regr_slope(gap, day)) - 1 AS drift_per_day,
           CASE WHEN regr_r2(gap, day) < 1 - 1e-9 AND stddev_pop(gap) > 1e-9
                THEN corr(gap, day) * sqrt((days - 2) / (1 - regr_r2(gap, day))) END AS t_score
    FROM gaps JOIN (VALUES (1), (2)) needed(least_others) ON others >= least_others
    GROUP BY country, city, location, parameter, least_others
    HAVING count(*) >= 4
)
SELECT * EXCLUDE (least_others)
FROM trends LEFT JOIN (
    SELECT country, city, location, parameter,
           abs(drift_per_day) >= 0.005 AND coalesce(abs(t_score) >= 5, true) AS drifting
    FROM trends WHERE least_others = 2
) USING (country, city, location, parameter)
WHERE least_others = 1
