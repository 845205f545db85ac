"""Readers for the platform's exports, and table storage in Parquet and delimited files."""
