"""Transform an extract into a batch: name normalization, the user's cast query, audit columns and schema alignment."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from keepstep.functions.names import (
    quote_identifiers,
    column,
    distinct_names,
    quote_identifier,
)

_ENDS_IN_FROM = re.compile(r"\bfrom\s*\Z", re.IGNORECASE)
_BOUNDED_TEXT = re.compile(r"(?:var)?char\((\d+)\)")


def lowercase_column_names(df: DataFrame) -> DataFrame:
    """Lowercase all column names, raising ``ValueError`` if any collide."""
    lowercased = _lowercase_columns(df)
    if duplicates := _find_duplicate_names(lowercased.columns):
        raise ValueError(f"column names collide in lower case: {', '.join(duplicates)}")
    return lowercased


def ends_in_from(query: str) -> bool:
    """Return whether ``query`` ends with the ``from`` keyword, as in ``select a, b from``."""
    return bool(_ENDS_IN_FROM.search(query))


def select_from(df: DataFrame, query: str) -> DataFrame:
    """Run the Spark SQL ``query``, which must end in ``from``, against ``df``."""
    if not ends_in_from(query):
        raise ValueError(f"the query must end in 'from': {query!r}")
    escaped_query = query.replace("{", "{{").replace("}", "}}")
    return df.sparkSession.sql(escaped_query + " {rows}", rows=df)


def cast_extract(extract: DataFrame, cast_query: str | None = None) -> DataFrame:
    """Lowercase the extract's column names and apply the optional cast query.

    The query may return duplicate column names, since its columns can be matched to a table by position.
    """
    df = lowercase_column_names(extract)
    if cast_query and cast_query.strip():
        return _lowercase_columns(select_from(df, cast_query))
    return df


def with_audit_columns(
    df: DataFrame, source_name: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Add ``source_name`` and ``loaded_at``, the run's UTC timestamp as a yyyy-MM-dd HH:mm:ss string.

    The timestamp is a literal because ``current_timestamp()`` would be re-evaluated on every action.
    """
    loaded_at_utc = (loaded_at or datetime.now(UTC)).astimezone(UTC)
    timestamp = loaded_at_utc.strftime("%Y-%m-%d %H:%M:%S")
    return df.withColumns(
        {"source_name": F.lit(source_name), "loaded_at": F.lit(timestamp)}
    )


def first_rows(df: DataFrame, limit: int, order: Sequence[str]) -> DataFrame:
    """Return the first ``limit`` rows sorted by ``order``. The other columns break ties deterministically."""
    return df.orderBy(*quote_identifiers(distinct_names([*order, *df.columns]))).limit(
        limit
    )


def align_by_name(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast the columns of ``df`` to ``schema``, matching names case-insensitively.

    Spark inserts by position and fails only on incompatible types. Missing or extra columns raise
    ``ValueError``, so schema drift in the source is detected instead of causing a partial load.
    """
    df = _lowercase_columns(df)
    source_fields = {field.name: field for field in df.schema}
    target_names = [name.lower() for name in schema.names]
    missing = [name for name in target_names if name not in source_fields]
    extra = [
        name for name in source_fields if name not in target_names
    ] + _find_duplicate_names(df.columns)
    if missing or extra:
        raise ValueError(
            f"the batch doesn't fit the table: it lacks {missing} and adds {extra}"
        )
    return df.select(
        *(_safe_cast(source_fields[field.name.lower()], field) for field in schema)
    )


def _lowercase_columns(df: DataFrame) -> DataFrame:
    names = [name.lower() for name in df.columns]
    return df if names == df.columns else df.toDF(*names)


def _find_duplicate_names(names: Sequence[str]) -> list[str]:
    return sorted(name for name, count in Counter(names).items() if count > 1)


def _safe_cast(source_field: StructField, target_field: StructField) -> Column | str:
    """Cast ``source_field`` to ``target_field`` and enforce CHAR/VARCHAR length, so a later write can't reject it."""
    char_match = _BOUNDED_TEXT.fullmatch(
        target_field.metadata.get("__CHAR_VARCHAR_TYPE_STRING", "")
    )
    if (source_field.name, source_field.dataType) == (
        target_field.name,
        target_field.dataType,
    ) and not char_match:
        return quote_identifier(source_field.name)
    value = column(source_field.name).cast(target_field.dataType)
    if char_match:
        length_error = F.raise_error(
            f"a value of {target_field.name} is too long for {char_match[0]}"
        )
        value = F.when(
            F.length(F.rtrim(value)) > int(char_match[1]), length_error
        ).otherwise(value)
    return value.alias(target_field.name)
