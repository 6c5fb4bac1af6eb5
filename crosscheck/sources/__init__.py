"""Readers and writers: landing tables, CSV, JSON, Parquet, workbooks, raw upload lines."""
