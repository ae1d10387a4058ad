SELECT partition_id, msg_offset,
       CASE WHEN payload_bytes = 0 THEN 'empty'
            WHEN NOT is_object THEN 'malformed'
            WHEN misshapen OR fails_strictly THEN 'wrong_type'
            WHEN len(lacking) > 0 THEN 'missing_field'
            ELSE 'accepted' END AS verdict,
       CASE WHEN verdict = 'missing_field' THEN list_aggregate(lacking, 'string_agg') END AS missing,
       payload_bytes
FROM (
    SELECT *, [field FOR field IN
               ['location', 'parameter', 'date', 'coordinates', 'unit', 'country', 'city', 'value']
               IF json_extract_string(object, '$.' || field) IS NULL] AS lacking
    FROM json_records WHERE source = 'typed'
)
