-- The usable readings in µg/m³.
SELECT *, value * ugm3_factor AS concentration
FROM series_rows JOIN parameter_units USING (parameter, unit)
