"""Readers and writers: tables, parsed text records, cells, JDBC, files and messages."""
