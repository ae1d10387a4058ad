WITH RECURSIVE placed AS (
    SELECT location FROM positions WHERE latitude <> 0 OR longitude <> 0
), links AS (
    SELECT origin, location AS other
    FROM distances JOIN placed USING (location) WHERE distance_km <= 0.2
), reach AS (
    SELECT location, location AS reached FROM placed
    UNION
    SELECT location, other FROM reach JOIN links ON reached = origin
)
SELECT location, min(reached) AS site, count(*) AS site_size FROM reach GROUP BY ALL
