"""Operators that turn a raw text corpus into training data. The rest of the library doesn't depend on them."""
