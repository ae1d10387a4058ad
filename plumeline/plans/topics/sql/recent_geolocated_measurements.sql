SELECT location, parameter, date_utc, date_local, latitude, longitude, unit, country, city, value
FROM typed_decoded
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND ts >= TIMESTAMP '2024-01-30 23:00:00'
