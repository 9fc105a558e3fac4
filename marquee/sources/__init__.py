"""Readers and writers: CSV, JSON Lines and Parquet tables, versioned snapshots."""
