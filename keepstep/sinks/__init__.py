"""Sinks for loads: catalog tables with resumable commits, and plain directories."""
