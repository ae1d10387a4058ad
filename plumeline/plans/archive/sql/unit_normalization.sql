SELECT row_id, parameter, CASE WHEN is_usable THEN value * ugm3_factor END AS concentration,
       CASE WHEN ugm3_factor IS NULL THEN 'unknown_unit'
            WHEN NOT is_usable THEN 'bad_value'
            WHEN ugm3_factor = 1 THEN 'unchanged'
            ELSE 'converted' END AS outcome
FROM (SELECT * REPLACE (lower(parameter) AS parameter) FROM archive_rows)
LEFT JOIN parameter_units USING (parameter, unit)
