-- Each run with its cutoff, and the total and the page count that its first page gives.
SELECT r.run_id, endpoint, profile, r.found AS planned, p.found,
       make_timestamp(epoch_us(as_of)) AS started,
       date_trunc('second', started - INTERVAL 1 HOUR) AS cutoff,
       CASE WHEN page_limit > 0 THEN page_limit ELSE 10000 END AS page_size,
       CASE WHEN p.found IS NULL THEN 0
            ELSE greatest(1, ceil(p.found / page_size))::BIGINT END AS n_pages
FROM ingest_runs r
LEFT JOIN page_answers p
    ON p.run_id = r.run_id AND page = 1 AND is_good AND (profile <> 'raw' OR status = 200)
