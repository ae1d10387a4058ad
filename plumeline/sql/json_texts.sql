-- Every payload and every element of a good page; `object` is null unless it is a JSON object.
SELECT *, CASE WHEN try(json_type(text)) = 'OBJECT' THEN text END AS object
FROM (
    SELECT * FROM topic_messages
    UNION ALL BY NAME
    SELECT 'page' AS source, run_id, page, unnest(range(fetched))::INT AS pos,
           nullif(unnest(json_extract(envelope, '$.results[*]')::VARCHAR[]), 'null') AS text
    FROM page_answers
    WHERE is_good
)
