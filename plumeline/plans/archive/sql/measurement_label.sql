SELECT row_id,
       format('Measurement: Param={}, Value={} {} at {}, {}, {}.',
              coalesce(parameter, 'null'),
              CASE WHEN value IS NULL THEN 'null'
                   WHEN isnan(value) THEN 'NaN'
                   WHEN isinf(value) THEN if(value < 0, '-Infinity', 'Infinity')
                   ELSE if(signbit(value), '-', '') || abs(value)::VARCHAR::DECIMAL(38, 6) END,
              coalesce(unit, 'null'), coalesce(location, 'null'), coalesce(city, 'null'),
              coalesce(country, 'null')) AS label
FROM measurements
