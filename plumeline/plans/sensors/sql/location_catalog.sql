SELECT location,
       last(country ORDER BY received_at, row_id) FILTER (country <> '') AS country,
       last(city ORDER BY received_at, row_id) FILTER (city <> '') AS city,
       last(latitude ORDER BY received_at, row_id) FILTER (on_globe) AS latitude,
       last(longitude ORDER BY received_at, row_id) FILTER (on_globe) AS longitude,
       coalesce(string_agg(DISTINCT parameter, ',' ORDER BY parameter), '') AS parameters,
       min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS row_count
FROM archive_rows
WHERE location IS NOT NULL
GROUP BY ALL
