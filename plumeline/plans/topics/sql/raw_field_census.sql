WITH entries AS (
    SELECT partition_id, msg_offset, sent_at, unnest(json_keys(object)) AS field,
           unnest(json_type(object, '$.*')) AS kind,
           generate_subscripts(json_keys(object), 1) AS place
    FROM json_texts WHERE source = 'raw'
), last_entries AS (
    SELECT sent_at, field, arg_max(kind, place) AS kind
    FROM entries GROUP BY partition_id, msg_offset, sent_at, field
)
SELECT field,
       CASE WHEN kind = 'VARCHAR' THEN 'string'
            WHEN kind IN ('BOOLEAN', 'OBJECT', 'ARRAY', 'NULL') THEN lower(kind)
            ELSE 'number' END AS json_type,
       count(*) AS messages, min(sent_at) AS first_sent, max(sent_at) AS last_sent,
       field IN ('location', 'parameter', 'date', 'value', 'unit', 'coordinates', 'country', 'city')
       AS in_schema
FROM last_entries
GROUP BY ALL
