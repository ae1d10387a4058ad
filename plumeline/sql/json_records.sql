-- The fields of every JSON text. The lists are of value, latitude, longitude and further
-- coordinates: as JSON, as unquoted numbers, with non-finite ones too, and with quoted ones too.
SELECT *, object IS NOT NULL AS is_object,
       object ->> '$.location' AS location, object ->> '$.parameter' AS parameter,
       object ->> '$.date.utc' AS date_utc, object ->> '$.date.local' AS date_local,
       object ->> '$.unit' AS unit, object ->> '$.country' AS country, object ->> '$.city' AS city,
       CASE WHEN regexp_full_match(date_utc,
                '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:[0-5]\d)')
            THEN make_timestamp(epoch_us(try_cast(date_utc AS TIMESTAMPTZ))) END AS ts,
       location IS NOT NULL AND parameter IS NOT NULL AND ts IS NOT NULL AS is_reading,
       coalesce(json_type(object, '$.date') NOT IN ('OBJECT', 'NULL')
                OR json_type(object, '$.coordinates') NOT IN ('OBJECT', 'NULL'), false) AS misshapen,
       list_count(strict) < list_count(tokens) AS fails_strictly,
       list_count(lenient) < list_count(tokens) AS fails_leniently
FROM (
    SELECT *, [try_cast(t AS DOUBLE) FOR t IN tokens] AS bare,
           [try_cast(regexp_replace(t, '^"(NaN|-?Infinity)"$', '\1') AS DOUBLE)
            FOR t IN tokens] AS strict,
           [try_cast(regexp_replace(t,
                '^" *(NaN|-?Infinity|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?) *"$', '\1') AS DOUBLE)
            FOR t IN tokens] AS lenient
    FROM (
        SELECT *, [nullif(t::VARCHAR, 'null') FOR t IN
                   json_extract(object, ['$.value', '$.coordinates.latitude', '$.coordinates.longitude'])
                   || json_extract(object, '$.coordinates.*')] AS tokens
        FROM json_texts
    )
)
