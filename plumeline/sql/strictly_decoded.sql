-- The messages of both topics under the typed schema.
SELECT *, strict[1] AS value,
       CASE WHEN list_count(strict[2:]) = list_count(tokens[2:]) THEN strict[2] END AS latitude,
       CASE WHEN list_count(strict[2:]) = list_count(tokens[2:]) THEN strict[3] END AS longitude
FROM json_records
