"""Spark ML models and the experiments that compare them."""
