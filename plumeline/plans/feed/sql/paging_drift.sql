WITH totals AS (
    SELECT run_id, count(*) AS pages, min(found) AS found_min, max(found) AS found_max
    FROM page_answers WHERE is_good GROUP BY ALL
), sightings AS (
    SELECT run_id, count(DISTINCT page) AS seen_on
    FROM json_records WHERE source = 'page' AND is_reading
    GROUP BY run_id, location, parameter, ts
)
SELECT run_id, pages, found_min, found_max, count(seen_on) AS readings,
       count(*) FILTER (seen_on > 1) AS repeated_readings,
       found_min IS DISTINCT FROM found_max OR repeated_readings > 0 AS drifted
FROM totals LEFT JOIN sightings USING (run_id)
WHERE pages >= 2
GROUP BY run_id, pages, found_min, found_max
