-- The messages of both topics.
SELECT source, partition_id, msg_offset, make_timestamp(epoch_us(sent_at)) AS sent_at,
       key IS NULL AS keyless, coalesce(octet_length(value), 0)::INT AS payload_bytes,
       md5(value) AS payload_md5, try(decode(value)) AS text
FROM (
    SELECT 'typed' AS source, * FROM typed_messages
    UNION ALL
    SELECT 'raw', * FROM raw_messages
)
