SELECT CASE grouping(country, city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'world' END
       AS area_level,
       parameter, country, city, count(*) AS readings, count(DISTINCT location) AS locations,
       avg(concentration) AS mean_concentration, max(concentration) AS max_concentration
FROM concentration_rows
GROUP BY parameter, ROLLUP (country, city)
