SELECT run_id, page,
       concat(endpoint, '?limit=', page_size, '&page=', page,
              CASE WHEN profile = 'typed' THEN '&has_geo=true' END,
              '&date_from=', strftime(cutoff, '%Y-%m-%dT%H:%M:%S')) AS url,
       status, if(usable, found, NULL) AS found, if(usable, fetched, NULL) AS fetched,
       CASE WHEN failed THEN 'run_failed' WHEN usable THEN 'loaded' ELSE 'skipped' END AS outcome
FROM (
    SELECT *, is_good AND (profile <> 'raw' OR status = 200) AS usable
    FROM (
        SELECT * EXCLUDE (found), n_pages NOT BETWEEN 1 AND 2147483647 AS failed,
               unnest(generate_series(1, if(failed, 1, n_pages)))::INT AS page
        FROM sized_runs WHERE profile IN ('typed', 'raw')
    )
    LEFT JOIN page_answers USING (run_id, page)
)
