SELECT partition_id, msg_offset, location, parameter, date_utc, date_local,
       lenient[2] AS latitude, lenient[3] AS longitude, unit, country, city,
       coalesce(lenient[1], 0) AS value, lenient[1] IS NULL AS value_defaulted, false AS rejected
FROM json_records
WHERE source = 'raw' AND is_object AND NOT misshapen AND NOT fails_leniently
UNION ALL BY NAME
SELECT partition_id, msg_offset, true AS rejected
FROM json_records
WHERE source = 'raw' AND (NOT is_object OR misshapen OR fails_leniently)
