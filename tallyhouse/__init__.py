"""Spark jobs for game sales, football event logs, building sensors and text corpora."""

__version__ = "0.2.0"
