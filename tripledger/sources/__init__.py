"""Readers and writers for incoming files, Parquet tables, databases and scratch storage."""
