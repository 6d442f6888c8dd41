"""Structured Streaming ingest of the review, tip and raw-line feeds."""
