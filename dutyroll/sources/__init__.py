"""Source schemas, typed readers and ingestion checks."""
