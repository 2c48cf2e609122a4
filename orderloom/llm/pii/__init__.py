"""PII detection and redaction using only built-in DataFrame functions."""
