SELECT row_number() OVER (ORDER BY partition_id, msg_offset) - 1 AS row_id,
       location, parameter, date_utc, date_local, latitude, longitude, unit, country, city, value
FROM typed_decoded
