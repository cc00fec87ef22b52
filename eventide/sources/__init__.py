"""Readers and writers: raw tables, delimited text, JSON lines, topics and partitioned Parquet."""
