SELECT location, parameter, ts, value, unit, sent_at
FROM usable_messages
QUALIFY row_number() OVER (
    PARTITION BY location, parameter
    ORDER BY ts DESC, sent_at DESC, partition_id DESC, msg_offset DESC) = 1
