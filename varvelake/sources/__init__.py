"""Readers and writers for raw folders, JSON snapshots, Parquet tables and scratch storage."""
