SELECT run_id, found, n_pages AS pages_expected, count(DISTINCT page) AS pages_good,
       count(pos) AS received,
       count(*) FILTER (outcome = 'rejected') AS rejected,
       count(*) FILTER (outcome = 'filtered') AS filtered,
       count(*) FILTER (outcome = 'publishable') AS publishable
FROM sized_runs LEFT JOIN run_pages USING (run_id) LEFT JOIN run_records USING (run_id, page)
GROUP BY ALL
