SELECT partition_id, msg_offset, sent_at, keyless, payload_bytes, payload_md5
FROM topic_messages WHERE source = 'raw'
