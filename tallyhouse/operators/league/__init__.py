"""Transformations of the football event log."""
