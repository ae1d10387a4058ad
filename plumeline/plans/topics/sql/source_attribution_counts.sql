WITH named AS (
    SELECT *, list_distinct([name ->> '$' FOR name IN json_extract(object, '$.attribution[*].name')
                             IF json_type(name) = 'VARCHAR']) AS names
    FROM json_records WHERE source = 'raw' AND is_object
)
SELECT provider, sent_at::DATE AS sent_day, count(*) AS messages,
       count(DISTINCT location) AS locations, count(DISTINCT parameter) AS parameters
FROM (SELECT *, unnest(CASE WHEN len(names) > 0 THEN names ELSE [NULL] END) AS provider FROM named)
GROUP BY ALL
