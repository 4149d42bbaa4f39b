"""Streaming loads that write rows to tables as they arrive."""
