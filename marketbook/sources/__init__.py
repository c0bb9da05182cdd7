"""Readers and writers for landed feeds, JSON Lines, staged CSV, Parquet tables and the shared scratch directory."""
