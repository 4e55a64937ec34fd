"""The models: ingest, staging, star schema, marts, analytics and jobs."""
