SELECT run_id, page, pos, location, parameter, date_utc FROM raw_publications
