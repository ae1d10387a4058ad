SELECT row_id, location, parameter, date_utc, date_local, latitude, longitude, unit, country, city,
       value, received_at
FROM archive_rows WHERE ts >= TIMESTAMP '2024-01-27 23:00:00'
