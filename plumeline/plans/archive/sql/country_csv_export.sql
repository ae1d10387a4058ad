SELECT row_id, location, parameter, date_utc, date_local, latitude, longitude, unit, country, city,
       value
FROM archive_rows
