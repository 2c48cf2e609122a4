"""Batch and streaming readers for messages and tables."""
