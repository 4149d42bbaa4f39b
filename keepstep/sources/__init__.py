"""Data sources for loads: databases, Spark tables, delimited text and reference files."""
