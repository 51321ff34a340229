"""Readers and writers for CSV, partitioned Parquet and the shared working directory."""
