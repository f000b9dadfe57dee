"""Readers and writers: parquet tables (batch and stream), text files, topics, JDBC, keyed tables."""

from eddy.sources.tables import read_table, stream_table, table_path

__all__ = ["read_table", "stream_table", "table_path"]
