-- The typed topic under the typed schema.
SELECT * FROM strictly_decoded WHERE source = 'typed'
