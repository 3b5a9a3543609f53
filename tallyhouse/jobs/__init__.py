"""Batch jobs that write their results to storage and can be rerun after an interruption."""
