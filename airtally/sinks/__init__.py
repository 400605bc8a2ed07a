"""Sinks for job output: tables, counter stores, topics and databases."""
