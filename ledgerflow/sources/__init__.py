"""Readers and writers: Parquet tables, workbooks and the upload sheets."""
