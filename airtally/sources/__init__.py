"""Readers for Parquet tables, message topics and text files."""
