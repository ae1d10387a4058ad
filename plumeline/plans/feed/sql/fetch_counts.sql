SELECT run_id, page, found, fetched FROM page_answers WHERE status = 200
