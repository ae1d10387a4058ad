WITH fetched_readings AS (
    SELECT DISTINCT run_id, as_of, endpoint, profile, location, parameter, ts
    FROM json_records JOIN page_answers USING (run_id, page) JOIN ingest_runs USING (run_id)
    WHERE is_reading AND (profile <> 'raw' OR status = 200)
), turns AS (
    SELECT run_id, row_number() OVER (
        PARTITION BY endpoint, profile, location, parameter, ts ORDER BY as_of, run_id) AS turn
    FROM fetched_readings
)
SELECT run_id, count(turn) AS readings, count(*) FILTER (turn > 1) AS seen_before,
       count(*) FILTER (turn = 1) AS first_seen
FROM ingest_runs LEFT JOIN turns USING (run_id)
GROUP BY ALL
