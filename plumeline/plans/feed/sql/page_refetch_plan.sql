SELECT run_id, page,
       CASE WHEN attempt IS NULL THEN 'never_fetched'
            WHEN status IS NULL THEN 'no_response'
            WHEN status NOT BETWEEN 200 AND 299 OR (profile = 'raw' AND status <> 200)
            THEN 'bad_status'
            WHEN fetched IS NULL THEN 'bad_body'
            WHEN page = 1 AND found IS NULL THEN 'no_total' END AS reason,
       status AS last_status, coalesce(attempt, 0) + 1 AS next_attempt
FROM (
    SELECT run_id, profile,
           greatest(1, ceil(coalesce(found, planned, 0) / page_size))::BIGINT AS needed,
           unnest(generate_series(1, needed))::INT AS page
    FROM sized_runs
)
LEFT JOIN page_answers USING (run_id, page)
WHERE reason IS NOT NULL
