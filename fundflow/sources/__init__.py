"""Readers for the raw inputs: CSV exports, event id folders and Parquet tables."""
