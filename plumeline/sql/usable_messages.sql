-- The typed messages that name a reading and a unit and hold an unquoted, non-negative value.
SELECT *, bare[1] AS value, date_trunc('hour', ts) AS hour_start
FROM json_records
WHERE source = 'typed' AND is_reading AND unit IS NOT NULL AND bare[1] >= 0
