WITH levels AS (
    SELECT location, avg(concentration) AS level
    FROM concentration_rows WHERE parameter = 'pm25' GROUP BY ALL
), near AS (
    SELECT place_id, level, 1 / pow(greatest(distance_km, 1), 2) AS weight
    FROM distances JOIN levels USING (location) WHERE distance_km <= 25
)
SELECT place_id, count(level) AS locations, sum(weight * level) / sum(weight) AS pm25,
       pm25 * population AS exposure
FROM places LEFT JOIN near USING (place_id)
GROUP BY place_id, population
