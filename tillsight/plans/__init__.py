"""Whole jobs: each reads a folder of Parquet tables and returns a result DataFrame."""
