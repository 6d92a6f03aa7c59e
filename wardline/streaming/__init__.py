"""Streaming ingest of upload files."""
