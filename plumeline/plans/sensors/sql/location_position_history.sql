WITH fixes AS (
    SELECT location, ts, latitude, longitude
    FROM archive_rows WHERE location IS NOT NULL AND ts IS NOT NULL AND on_globe
    QUALIFY row_number() OVER (PARTITION BY location, ts ORDER BY received_at DESC, row_id DESC) = 1
), moves AS (
    SELECT *, [latitude, longitude] IS DISTINCT FROM
              lag([latitude, longitude]) OVER (PARTITION BY location ORDER BY ts) AS moved
    FROM fixes
), versions AS (
    SELECT *, (sum(moved::INT) OVER (PARTITION BY location ORDER BY ts))::INT AS version FROM moves
)
SELECT location, version, latitude, longitude, min(ts) AS valid_from,
       lead(min(ts)) OVER (PARTITION BY location ORDER BY version) AS valid_to, count(*) AS instants
FROM versions
GROUP BY location, version, latitude, longitude
