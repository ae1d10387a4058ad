WITH steps AS (
    SELECT *, value <> lag(value) OVER in_order
              OR ts > lag(ts) OVER in_order + INTERVAL 2 HOUR AS breaks
    FROM series_rows
    WINDOW in_order AS (PARTITION BY location, parameter, unit ORDER BY ts)
), runs AS (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY location, parameter, unit ORDER BY ts) AS run
    FROM steps
)
SELECT location, parameter, unit, min(ts) AS run_start, max(ts) AS run_end, count(*) AS readings,
       value
FROM runs
GROUP BY location, parameter, unit, run, value
HAVING run_end >= run_start + INTERVAL 6 HOUR
