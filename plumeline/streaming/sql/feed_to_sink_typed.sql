SELECT * FROM typed_publications
