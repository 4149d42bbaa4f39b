"""Text statistics implemented with built-in Spark functions. Null is treated as an empty string.

Words are delimited by ASCII whitespace. Each metric is an independent expression, so it costs nothing
when a conditional expression short-circuits before it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def n_matches(text: Column, pattern: str) -> Column:
    """Count the matches of the regular expression ``pattern``."""
    return F.size(_extract_matches(text, pattern)).cast("bigint")


def n_words(text: Column) -> Column:
    """Count the words in ``text``."""
    return n_matches(text, r"\S+")


def word_chars(text: Column) -> Column:
    """Count the code points in words."""
    without_spaces = F.replace(F.coalesce(text, F.lit("")), F.lit(" "), F.lit(""))
    return F.length(F.regexp_replace(without_spaces, r"\s+", "")).cast("bigint")


def n_symbols(text: Column) -> Column:
    """Count markup and decorative symbols."""
    return n_matches(text, "[#*$%&|<>]")


def n_nonblank_lines(text: Column) -> Column:
    """Count the lines that contain at least one word."""
    return F.size(_nonblank_lines(text)).cast("bigint")


def n_dup_lines(text: Column) -> Column:
    """Count the non-blank lines that duplicate an earlier line."""
    return _bind_once(_nonblank_lines(text), _n_duplicates).cast("bigint")


def n_repeat_words(text: Column, width: int = 5) -> Column:
    """Count the words covered by repeated n-grams of ``width`` words, including their first occurrences."""

    def count_repeated_words(words: Column) -> Column:
        n_ngrams = F.greatest(F.size(words) - width + 1, F.lit(0))
        ngrams = F.arrays_zip(
            *(F.slice(words, shift + 1, n_ngrams) for shift in range(width))
        )
        # Most texts have no repeated n-grams, so check for duplicate hashes first to avoid a sort.
        return _bind_once(
            F.transform(ngrams, lambda ngram: F.xxhash64(ngram)),
            lambda hashes: F.when(
                _n_duplicates(hashes) > 0,
                _n_covered_positions(_duplicate_positions(hashes), width),
            ).otherwise(0),
        )

    return _bind_once(_extract_matches(text, r"\S+"), count_repeated_words).cast(
        "bigint"
    )


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often it is referenced."""
    return F.transform(F.array(value), func)[0]


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def _nonblank_lines(text: Column) -> Column:
    return F.filter(
        F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(r"\S")
    )


def _n_duplicates(values: Column) -> Column:
    return F.size(values) - F.size(F.array_distinct(values))


def _duplicate_positions(values: Column) -> Column:
    """Return the positions of the values that occur more than once, in ascending order."""

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (entry.value == F.get(sorted_entries, i - 1).value) | (
                entry.value == F.get(sorted_entries, i + 1).value
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate).place)

    indexed_values = F.transform(
        values,
        lambda value, position: F.struct(value.alias("value"), position.alias("place")),
    )
    return _bind_once(F.sort_array(indexed_values), find_adjacent_duplicates)


def _n_covered_positions(starts: Column, width: int) -> Column:
    """Count the distinct positions covered by windows of ``width`` at ``starts``, which must be ascending."""

    def sum_coverage(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda position, i: F.least(
                F.lit(width), position - F.get(positions, i - 1)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return _bind_once(starts, sum_coverage)
