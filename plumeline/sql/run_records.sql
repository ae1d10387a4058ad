-- Every record that a run received, with what the run does with it.
SELECT *,
       CASE WHEN NOT is_object OR (profile <> 'raw' AND fails_leniently) THEN 'rejected'
            WHEN ts >= cutoff AND (profile = 'raw' OR lenient[2] + lenient[3] IS NOT NULL)
            THEN 'publishable'
            ELSE 'filtered' END AS outcome
FROM json_records JOIN run_pages USING (run_id, page)
