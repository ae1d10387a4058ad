-- By brute force, the distance from every place and location to every location.
SELECT a.place_id, a.location AS origin, b.location,
       2 * 6371 * asin(least(1, sqrt(
           pow(sin(radians(b.latitude - a.latitude) / 2), 2)
           + cos(radians(a.latitude)) * cos(radians(b.latitude))
           * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_km
FROM (
    SELECT place_id, latitude, longitude FROM places
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    UNION ALL BY NAME
    SELECT * FROM positions
) a
JOIN positions b ON a.location IS DISTINCT FROM b.location
