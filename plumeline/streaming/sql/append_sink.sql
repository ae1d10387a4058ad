SELECT partition_id, msg_offset, text AS message FROM topic_messages WHERE source = 'raw'
