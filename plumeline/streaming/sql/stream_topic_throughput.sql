SELECT source AS topic, partition_id, time_bucket(INTERVAL 10 MINUTE, sent_at) AS window_start,
       count(*) AS messages, sum(payload_bytes)::BIGINT AS payload_bytes,
       count(*) FILTER (object IS NULL) AS broken,
       min(msg_offset) AS min_offset, max(msg_offset) AS max_offset
FROM json_texts WHERE source <> 'page'
GROUP BY ALL
