SELECT run_id, page, planned_pages AS n_pages, strftime(cutoff, '%Y-%m-%dT%H:%M:%S') AS date_from,
       concat(endpoint, '?limit=', page_size, '&page=', page,
              CASE WHEN profile = 'typed' THEN '&has_geo=true' END, '&date_from=', date_from) AS url
FROM (
    SELECT *, greatest(1, ceil(planned / page_size))::BIGINT AS planned_pages,
           unnest(generate_series(1, planned_pages))::INT AS page
    FROM sized_runs
)
