SELECT * EXCLUDE (error) FROM ({{ingest_reviews}}) WHERE error IS NULL
