"""Batch jobs that write tables. Each is idempotent and safe to interrupt."""
