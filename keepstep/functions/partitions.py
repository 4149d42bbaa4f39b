"""Normalization and validation of partition values for Hive-style partitioned tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from keepstep.functions.names import column

# Directory name that Spark uses for rows with a null or empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# File system limit on directory name length, and the characters that are percent-encoded to three bytes.
MAX_DIR_NAME_BYTES = 255
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1F"#%'*/:=?\\\x7F{\[\]^]"""


def partition_value(df: DataFrame, col_name: str) -> Column:
    """Return each row's partition value, mapping empty strings and ``HIVE_DEFAULT_PARTITION`` to null."""
    value = column(col_name)
    if isinstance(df.schema[col_name].dataType, StringType):
        return F.when(~value.isin("", HIVE_DEFAULT_PARTITION), value)
    return value


def fits_partition_dir_name(value: Column, col_name: str) -> Column:
    """Check whether the string ``value`` of partition column ``col_name`` fits the directory name length limit."""
    limit = MAX_DIR_NAME_BYTES - len(f"{col_name}=".encode())
    size = F.octet_length(value)
    return (
        value.isNull()
        | (3 * size <= limit)
        | (size + 2 * F.regexp_count(value, F.lit(_ESCAPED_CHARS_PATTERN)) <= limit)
    )


def validated_partition_value(df: DataFrame, col_name: str) -> Column:
    """Return ``partition_value`` with a runtime check that fails if it is too long for a directory name."""
    value = partition_value(df, col_name)
    if not isinstance(df.schema[col_name].dataType, StringType):
        return value
    message = F.lit(
        f"a value of {col_name} is too long to name a partition folder of {MAX_DIR_NAME_BYTES} bytes: "
    )
    error_expr = F.raise_error(
        F.concat(message, F.substring(column(col_name), 1, 40), F.lit("..."))
    )
    return F.when(fits_partition_dir_name(column(col_name), col_name), value).otherwise(
        error_expr
    )


def normalize_partition_values(df: DataFrame, col_name: str) -> DataFrame:
    """Normalize the partition column to the values that would be read back from a partitioned table."""
    return df.withColumn(col_name, partition_value(df, col_name))
