-- What the typed runs publish.
SELECT location, parameter, date_utc, date_local, lenient[2] AS latitude, lenient[3] AS longitude,
       unit, country, city, coalesce(lenient[1], 0) AS value
FROM run_records
WHERE profile = 'typed' AND outcome = 'publishable'
