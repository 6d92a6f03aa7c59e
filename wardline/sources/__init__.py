"""Readers and writers: warehouse tables, CSV text, CSV exports and JDBC."""
