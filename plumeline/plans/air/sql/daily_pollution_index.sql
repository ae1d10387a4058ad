WITH days AS (
    SELECT location, parameter, reading_day, avg(concentration) AS mean
    FROM concentration_rows GROUP BY ALL
)
SELECT location, reading_day, index_low + index_slope * (mean - conc_low) AS index_value,
       d.parameter AS dominant, category,
       (count(*) OVER (PARTITION BY location, reading_day))::INT AS pollutants
FROM days d ASOF JOIN index_bands b ON d.parameter = b.parameter AND mean >= conc_low
QUALIFY row_number() OVER (PARTITION BY location, reading_day ORDER BY index_value DESC, dominant) = 1
