"""DataFrame-to-DataFrame transformations.

The order job's operators (decoding, validation, enrichment, routing, stock) are row-wise, never
shuffle, and support both batch and streaming DataFrames.
"""
