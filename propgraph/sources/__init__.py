"""Readers for delimited files, Parquet tables and bulk-import CSV."""
