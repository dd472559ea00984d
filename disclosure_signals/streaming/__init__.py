"""Structured Streaming versions of ingestion, the ETL and the sentiment job."""
