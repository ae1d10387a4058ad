-- The final answer to each page, with what its envelope holds.
SELECT run_id, page, attempt, status, body, envelope,
       CASE WHEN regexp_full_match(envelope ->> '$.meta.found', ' *[+-]?\d+ *')
            THEN try_cast(envelope ->> '$.meta.found' AS BIGINT) END AS found,
       CASE WHEN json_type(envelope, '$.results') = 'ARRAY'
            THEN json_array_length(envelope, '$.results')::INT END AS fetched,
       coalesce(status BETWEEN 200 AND 299 AND fetched IS NOT NULL, false) AS is_good
FROM (
    SELECT *, CASE WHEN try(json_type(body)) = 'OBJECT' THEN body END AS envelope
    FROM feed_pages
    QUALIFY row_number() OVER (PARTITION BY run_id, page ORDER BY attempt DESC) = 1
)
