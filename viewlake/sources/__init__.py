"""Data sources and sinks: NDJSON folders, message brokers, bronze tables and versioned tables."""
