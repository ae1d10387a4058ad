SELECT * EXCLUDE (source, run_id, page, pos) FROM loosely_decoded WHERE source = 'raw'
