-- What the raw runs publish.
SELECT * FROM run_records WHERE profile = 'raw' AND outcome = 'publishable'
