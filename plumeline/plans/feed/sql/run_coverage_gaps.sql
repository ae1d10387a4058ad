SELECT endpoint, profile,
       lag(started) OVER (PARTITION BY endpoint, profile ORDER BY started) AS gap_start,
       cutoff AS gap_end, (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM sized_runs JOIN page_answers USING (run_id)
WHERE page = 1 AND status BETWEEN 200 AND 299 AND (profile <> 'raw' OR status = 200)
QUALIFY gap_seconds > 0
