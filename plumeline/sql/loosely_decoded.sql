-- Every JSON text under the loose schema.
SELECT source, run_id, page, pos, location, parameter, date_utc, date_local,
       CASE WHEN list_count(bare[2:]) = list_count(tokens[2:]) THEN bare[2]::FLOAT END AS latitude,
       CASE WHEN list_count(bare[2:]) = list_count(tokens[2:]) THEN bare[3]::FLOAT END AS longitude,
       unit, country, city, object ->> '$.value' AS value, lenient[1] AS value_number
FROM json_records
