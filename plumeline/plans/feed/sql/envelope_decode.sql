SELECT run_id, page, status,
       CASE WHEN json_type(envelope, '$.meta') = 'OBJECT'
            THEN coalesce(array_to_string(list_sort(json_keys(envelope, '$.meta')), ','), '')
       END AS meta_keys,
       found, fetched
FROM page_answers
