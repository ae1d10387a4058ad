SELECT run_id, page, pos, location, parameter, unit, ts, lenient[1] AS value
FROM raw_publications
QUALIFY row_number() OVER (
    PARTITION BY endpoint, location, parameter, unit, ts, lenient[1]
    ORDER BY started, run_id, page, pos) = 1
