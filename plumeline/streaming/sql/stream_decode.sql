SELECT partition_id, msg_offset, location, parameter, date_utc, date_local, latitude, longitude,
       unit, country, city, value
FROM strictly_decoded WHERE source = 'raw'
