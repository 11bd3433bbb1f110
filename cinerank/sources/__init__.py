"""Readers and writers: Parquet tables, CSV and text files, converters and schema reports."""
