"""Readers for tables, file streams, JDBC and message topics."""
from eddy.sources.streams import read_table_stream, read_topic_stream, read_socket_stream
from eddy.sources.tables import read_table, read_text_lines, table_path

__all__ = ["read_socket_stream", "read_table", "read_table_stream",
           "read_text_lines", "read_topic_stream", "table_path"]
