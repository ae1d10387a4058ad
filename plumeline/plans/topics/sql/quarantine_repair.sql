SELECT partition_id, msg_offset, location, parameter, date_utc, date_local,
       lenient[2] AS latitude, lenient[3] AS longitude, unit, country, city, lenient[1] AS value,
       CASE WHEN quoted = [1] THEN 'value' WHEN 1 IN quoted THEN 'both' ELSE 'coordinates' END
       AS repaired
FROM (
    SELECT *, [i FOR i IN generate_series(1, len(tokens))
               IF bare[i] IS NULL AND isfinite(lenient[i])] AS quoted
    FROM json_records
)
WHERE source = 'typed' AND NOT fails_leniently AND len(quoted) > 0
