"""Readers and writers: the raw tables, CSV ingestion, JDBC transfer, clustered
layouts, catalog listings and validated sinks."""
