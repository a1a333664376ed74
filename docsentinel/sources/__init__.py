"""Readers, declared schemas and sinks for the fraud tables."""

from docsentinel.sources.tables import Tables, read_table, stream_table

__all__ = ["Tables", "read_table", "stream_table"]
