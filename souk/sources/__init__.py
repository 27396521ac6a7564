"""Readers and writers: Parquet and CSV tables, JDBC, and the order topic."""
