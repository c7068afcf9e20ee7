"""Readers and writers for delivered files, input tables and the versioned Parquet store."""
