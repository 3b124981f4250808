"""Readers and writers: Parquet tables, JDBC databases and spreadsheet workbooks."""
