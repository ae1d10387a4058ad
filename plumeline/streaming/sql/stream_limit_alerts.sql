SELECT DISTINCT location, parameter, unit, hour_start, hourly_limit
FROM usable_messages JOIN parameter_units USING (parameter, unit)
WHERE value > hourly_limit
