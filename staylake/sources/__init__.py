"""Readers and writers: CSV exports, JSON Lines dumps and Parquet tables."""
