"""Parquet tables with atomic loads, and scratch space on shared storage."""
