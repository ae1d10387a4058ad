WITH last_messages AS (
    SELECT source, location, parameter, ts,
           CASE WHEN isfinite(lenient[1]) THEN lenient[1] END AS value
    FROM json_records WHERE is_reading
    QUALIFY row_number() OVER (
        PARTITION BY source, location, parameter, ts
        ORDER BY sent_at DESC, partition_id DESC, msg_offset DESC) = 1
)
SELECT location, parameter,
       count(*) FILTER (r.source IS NULL) AS typed_only,
       count(*) FILTER (t.source IS NULL) AS raw_only,
       count(t.source || r.source) FILTER (t.value IS NOT DISTINCT FROM r.value) AS agreeing,
       count(t.source || r.source) FILTER (t.value IS DISTINCT FROM r.value) AS differing
FROM (SELECT * FROM last_messages WHERE source = 'typed') t
FULL JOIN (SELECT * FROM last_messages WHERE source = 'raw') r USING (location, parameter, ts)
GROUP BY ALL
