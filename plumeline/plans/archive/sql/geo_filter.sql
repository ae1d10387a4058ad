SELECT row_id, location, parameter, date_utc, date_local, latitude, longitude, unit, country, city,
       value, received_at
FROM archive_rows WHERE latitude IS NOT NULL AND longitude IS NOT NULL
