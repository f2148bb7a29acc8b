"""Readers: stored Parquet tables, delimited files, workbooks and JDBC tables."""
