WITH RECURSIVE marked AS (
    SELECT {'day': reading_day, 'y': floor(8 * latitude)::INT,
            'x': (floor(8 * longitude)::INT + 2880) % 2880} AS cell, count(*) AS high_readings
    FROM concentration_rows WHERE parameter = 'pm25' AND value > hourly_limit AND on_globe
    GROUP BY ALL
), touching AS (
    SELECT a.cell AS a, b.cell AS b
    FROM marked a JOIN marked b
        ON abs(a.cell.day - b.cell.day) <= 1 AND abs(a.cell.y - b.cell.y) <= 1
        AND abs(a.cell.x - b.cell.x) IN (0, 1, 2879)
), reach AS (
    SELECT cell, cell AS reached FROM marked
    UNION
    SELECT cell, b FROM reach JOIN touching ON reached = a
)
SELECT event.day AS first_day, event.y AS cell_row, event.x AS cell_col, max(cell.day) AS last_day,
       count(*) AS cell_days, sum(high_readings)::BIGINT AS high_readings
FROM (SELECT cell, min(reached) AS event FROM reach GROUP BY cell) JOIN marked USING (cell)
GROUP BY ALL
