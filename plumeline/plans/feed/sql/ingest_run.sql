SELECT r.run_id, profile, coalesce(published, 0) AS published,
       CASE WHEN attempt IS NULL THEN 'never_fetched'
            WHEN status IS NULL THEN 'no_response'
            WHEN status NOT BETWEEN 200 AND 299 OR (profile = 'raw' AND status <> 200)
            THEN 'bad_status'
            WHEN fetched IS NULL THEN 'bad_body'
            WHEN p.found IS NULL THEN 'no_total' END AS failure
FROM ingest_runs r
LEFT JOIN (SELECT run_id, count(*) AS published FROM run_records
           WHERE outcome = 'publishable' GROUP BY ALL) counts ON counts.run_id = r.run_id
LEFT JOIN page_answers p ON p.run_id = r.run_id AND page = 1
WHERE profile IN ('typed', 'raw')
