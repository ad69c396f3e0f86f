"""Writers: partitioned Parquet with partition replacement, tables and delimited text."""
