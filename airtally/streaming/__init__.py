"""Structured Streaming jobs. Each can resume from its checkpoint after a stop or crash at any point."""
