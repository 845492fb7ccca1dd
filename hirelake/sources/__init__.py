"""Readers and writers: landed inputs, versioned Parquet tables, CSV and SQL databases."""
