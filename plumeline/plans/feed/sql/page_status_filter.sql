SELECT run_id, page, attempt, profile, status
FROM feed_pages JOIN ingest_runs USING (run_id)
WHERE status BETWEEN 200 AND 299 AND (profile <> 'raw' OR status = 200)
