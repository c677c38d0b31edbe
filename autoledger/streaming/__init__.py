"""Structured Streaming ingest of sales with running totals."""
