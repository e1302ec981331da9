"""Ingestion from event folders through topics into bronze, and audits of the ingested data."""
