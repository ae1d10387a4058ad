WITH changes AS (
    SELECT location, parameter, ts, bare[1] AS new_value, unit AS new_unit, sent_at
    FROM json_records WHERE source = 'typed' AND is_reading AND bare[1] IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY location, parameter, ts
        ORDER BY sent_at DESC, partition_id DESC, msg_offset DESC) = 1
), merged AS (
    SELECT *, CASE WHEN received_at IS NULL THEN 'inserted'
                   WHEN sent_at > received_at THEN 'replaced'
                   ELSE 'kept' END AS action
    FROM last_rows FULL JOIN changes USING (location, parameter, ts)
)
SELECT location, parameter, ts, if(action = 'kept', value, new_value) AS value,
       if(action = 'kept', unit, new_unit) AS unit,
       if(action = 'kept', received_at, sent_at) AS arrived_at, action
FROM merged
