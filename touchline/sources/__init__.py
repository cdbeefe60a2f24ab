"""Data I/O: declared schemas, Parquet and CSV tables, and shared storage."""
