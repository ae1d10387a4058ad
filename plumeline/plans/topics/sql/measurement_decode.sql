SELECT partition_id, msg_offset, location, parameter, date_utc, date_local, latitude, longitude,
       unit, country, city, value,
       CASE WHEN NOT is_object OR misshapen OR fails_strictly THEN text END AS corrupt
FROM typed_decoded
