WITH centred AS (
    SELECT *, median(value) OVER series AS series_median
    FROM series_rows
    WINDOW series AS (PARTITION BY location, parameter, unit)
    QUALIFY count(*) OVER series >= 24
)
SELECT location, parameter, unit, ts, value, series_median,
       (value - series_median)
       / nullif(1.4826 * median(abs(value - series_median)) OVER series, 0) AS score
FROM centred
WINDOW series AS (PARTITION BY location, parameter, unit)
QUALIFY abs(score) > 5
