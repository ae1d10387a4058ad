SELECT location, parameter, date_utc, date_local, lenient[2] AS latitude, lenient[3] AS longitude,
       unit, country, city, coalesce(lenient[1], 0) AS value
FROM json_records
WHERE source = 'raw' AND NOT misshapen AND NOT fails_leniently
  AND latitude IS NOT NULL AND longitude IS NOT NULL
