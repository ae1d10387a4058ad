SELECT row_id, location, parameter, ts, reading_day, value,
       if(is_reading, count(*) OVER (PARTITION BY location, parameter, ts), 1) AS copies
FROM archive_rows
QUALIFY NOT is_reading OR row_number() OVER (
    PARTITION BY location, parameter, ts ORDER BY received_at DESC, row_id DESC) = 1
