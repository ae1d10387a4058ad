-- Stored rows with their maps spread out. All times are on the UTC clock.
SELECT row_id, location, parameter, date['utc'] AS date_utc, date['local'] AS date_local,
       coordinates['latitude'] AS latitude, coordinates['longitude'] AS longitude,
       unit, country, city, value, make_timestamp(epoch_us(received_at)) AS received_at,
       CASE WHEN regexp_full_match(date_utc, zoned_time)
            THEN make_timestamp(epoch_us(try_cast(date_utc AS TIMESTAMPTZ))) END AS ts,
       CASE WHEN regexp_full_match(date_local, zoned_time)
            THEN make_timestamp(epoch_us(try_cast(date_local AS TIMESTAMPTZ))) END AS local_ts,
       ts::DATE AS reading_day, date_trunc('hour', ts) AS hour_start,
       location IS NOT NULL AND parameter IS NOT NULL AND ts IS NOT NULL AS is_reading,
       coalesce(isfinite(value) AND value >= 0, false) AS is_usable,
       coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false) AS on_globe
FROM (
    SELECT *, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)' AS zoned_time
    FROM measurements
)
