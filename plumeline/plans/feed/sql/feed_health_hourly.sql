SELECT endpoint, date_trunc('hour', make_timestamp(epoch_us(fetched_at))) AS hour_start,
       count(*) AS requests,
       count(*) FILTER (status BETWEEN 200 AND 299) AS succeeded,
       count(*) FILTER (status = 429) AS throttled,
       count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
       count(*) FILTER (status IS NULL) AS no_response,
       requests - succeeded - throttled - server_errors - no_response AS other_status,
       count(*) FILTER (attempt > 1) AS retries,
       coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes
FROM (SELECT DISTINCT * FROM feed_pages) JOIN ingest_runs USING (run_id)
GROUP BY endpoint, hour_start
