SELECT country, city, parameter, reading_day, sum(n)::BIGINT AS readings, count(*) AS locations,
       avg(mean) AS mean_concentration, max(highest) AS max_concentration
FROM (
    SELECT country, city, parameter, ts::DATE AS reading_day, location, count(*) AS n,
           avg(lenient[1] * ugm3_factor) AS mean, max(lenient[1] * ugm3_factor) AS highest
    FROM (
        SELECT * FROM json_records WHERE source = 'raw' AND is_reading
        QUALIFY row_number() OVER (PARTITION BY location, parameter, ts
                                   ORDER BY sent_at DESC, partition_id DESC, msg_offset DESC) = 1
    )
    JOIN parameter_units USING (parameter, unit)
    WHERE isfinite(lenient[1]) AND lenient[1] >= 0
      AND country IS NOT NULL AND city NOT IN ('', 'N/A')
    GROUP BY ALL
)
GROUP BY ALL
