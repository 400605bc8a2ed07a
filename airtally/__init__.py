"""Batch and streaming analytics for phone top-up ("recharge") messages, built on PySpark."""

__version__ = "0.1.0"
