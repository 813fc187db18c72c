"""Inputs: parquet tables, hit-log TSV files and incremental file loads."""
