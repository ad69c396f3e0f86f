"""Readers: Parquet tables, delimited feeds, dated folders and user SQL."""
