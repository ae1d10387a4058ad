WITH location_days AS (
    SELECT parameter, reading_day, country, city, location, avg(concentration) AS mean
    FROM concentration_rows WHERE country IS NOT NULL AND city NOT IN ('', 'N/A') GROUP BY ALL
)
SELECT parameter, reading_day,
       (row_number() OVER (PARTITION BY parameter, reading_day
                           ORDER BY round(avg(mean), 10) DESC, country, city))::INT AS city_rank,
       country, city, avg(mean) AS mean_concentration, count(*) AS locations
FROM location_days
GROUP BY parameter, reading_day, country, city
QUALIFY city_rank <= 5
