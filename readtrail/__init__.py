"""Content-engagement analytics on Spark, from a nested event log to dashboard tables."""

__version__ = "0.1.0"
