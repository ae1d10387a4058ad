SELECT location, hour_start,
       avg(concentration) FILTER (parameter = 'pm25') AS pm25,
       avg(concentration) FILTER (parameter = 'pm10') AS pm10,
       avg(concentration) FILTER (parameter = 'no2') AS no2,
       avg(concentration) FILTER (parameter = 'o3') AS o3,
       avg(concentration) FILTER (parameter = 'so2') AS so2,
       avg(concentration) FILTER (parameter = 'co') AS co,
       avg(concentration) FILTER (parameter = 'bc') AS bc,
       count(*) AS readings
FROM concentration_rows
GROUP BY ALL
