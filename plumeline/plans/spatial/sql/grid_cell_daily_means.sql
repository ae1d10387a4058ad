SELECT cell_degrees, floor(latitude / cell_degrees)::INT AS cell_row,
       floor(longitude / cell_degrees)::INT AS cell_col, parameter, reading_day,
       count(*) AS readings, count(DISTINCT location) AS locations,
       avg(concentration) AS mean_concentration
FROM (
    SELECT *, unnest([0.125, 1, 8]::DOUBLE[]) AS cell_degrees FROM concentration_rows WHERE on_globe
)
GROUP BY ALL
