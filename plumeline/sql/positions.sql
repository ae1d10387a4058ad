-- The last valid position of each location.
SELECT location, latitude, longitude FROM archive_rows
WHERE location IS NOT NULL AND on_globe
QUALIFY row_number() OVER (PARTITION BY location ORDER BY received_at DESC, row_id DESC) = 1
