SELECT partition_id, msg_offset, location, parameter, ts,
       max(ts) FILTER (ts <= sent_at) OVER (
           PARTITION BY partition_id ORDER BY msg_offset
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high_mark,
       (epoch_us(high_mark) - epoch_us(ts)) / 1e6 AS behind_seconds
FROM usable_messages
QUALIFY behind_seconds > 3600
