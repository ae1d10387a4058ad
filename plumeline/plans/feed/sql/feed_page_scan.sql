SELECT run_id, page, coalesce(tried, 0)::INT AS attempts, status, body
FROM (SELECT run_id, unnest(generate_series(1, n_pages))::INT AS page FROM sized_runs)
LEFT JOIN page_answers USING (run_id, page)
LEFT JOIN (SELECT run_id, page, count(DISTINCT attempt) AS tried FROM feed_pages GROUP BY ALL)
    USING (run_id, page)
