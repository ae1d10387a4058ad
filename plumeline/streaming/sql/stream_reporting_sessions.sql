WITH instants AS (
    SELECT location, ts, count(*) AS messages,
           ts > lag(ts) OVER (PARTITION BY location ORDER BY ts) + INTERVAL 2 HOUR AS opens
    FROM usable_messages GROUP BY location, ts
)
SELECT location, min(ts) AS session_start, max(ts) AS session_end, sum(messages)::BIGINT AS messages
FROM (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY location ORDER BY ts) AS session
    FROM instants
)
GROUP BY location, session
