"""Readers and writers: Parquet tables, CSV, JSON lines, workbooks, databases and object stores."""
