WITH days AS (
    SELECT location, reading_day, avg(concentration) AS mean
    FROM concentration_rows WHERE parameter = 'pm25' GROUP BY ALL
)
SELECT own.location, own.reading_day, own.mean AS own_mean, count(*) AS neighbours,
       median(other.mean) AS neighbour_median, own.mean / nullif(neighbour_median, 0) AS ratio
FROM distances d
JOIN days own ON own.location = d.origin
JOIN days other ON other.location = d.location AND other.reading_day = own.reading_day
WHERE distance_km <= 25
GROUP BY own.location, own.reading_day, own.mean
HAVING count(*) >= 3
