"""Helpers that tune how Spark executes a query plan without changing its results."""
