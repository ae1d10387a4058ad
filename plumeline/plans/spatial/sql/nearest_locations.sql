SELECT place_id,
       (row_number() OVER (
           PARTITION BY place_id ORDER BY round(distance_km, 9), location))::INT AS nearness,
       location, distance_km
FROM distances
WHERE place_id IS NOT NULL
QUALIFY nearness <= 3
