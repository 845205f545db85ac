"""Spark execution helpers: lineage truncation, skew handling and concurrent jobs."""
