"""Structured Streaming versions of the audit and its running counts."""
