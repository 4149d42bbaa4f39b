"""Helpers for moving small, size-checked results between Spark and the driver.

Use these only for control data (partition names, settings and load reports), never for table rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def collect_at_most(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows of ``df``. Raise ``ValueError`` rather than truncate if there are more than ``limit``."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"more than {limit} {description}")
    return rows


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a small DataFrame from Python rows. Arrow makes it a local relation, so no Spark job is needed."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def evaluate(spark: SparkSession, *constant_exprs: Column) -> Row:
    """Evaluate constant expressions. The optimizer constant-folds them, so no Spark job runs."""
    return spark.sql("VALUES (1)").select(*constant_exprs).first()
