-- The readings with a unit and a usable value.
SELECT * FROM last_rows WHERE is_usable AND unit IS NOT NULL
