-- The good pages that each run needs.
SELECT run_id, page, endpoint, profile, started, cutoff
FROM sized_runs JOIN page_answers USING (run_id)
WHERE page BETWEEN 1 AND n_pages AND is_good AND (profile <> 'raw' OR status = 200)
