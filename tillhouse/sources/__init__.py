"""Readers and writers: landed Parquet tables, JSON Lines, CSV and REST pages."""
