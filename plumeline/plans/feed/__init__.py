"""Jobs that ingest the paginated feed into topics and audit those loads."""
