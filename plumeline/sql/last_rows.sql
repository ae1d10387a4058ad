-- The last stored row of each reading.
SELECT * FROM archive_rows
WHERE is_reading
QUALIFY row_number() OVER (
    PARTITION BY location, parameter, ts ORDER BY received_at DESC, row_id DESC) = 1
