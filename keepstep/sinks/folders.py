"""Partitioned exports to plain directories, without a catalog table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from keepstep.functions.names import quote_identifiers
from keepstep.sinks.layout import OVERWRITE_MODE_KEY, distribute_for_write


def export_folders(
    df: DataFrame, path: str, partition_column: str, storage_format: str = "orc"
) -> DataFrame:
    """Overwrite the entire export at ``path`` with ``df`` and return a DataFrame that reads it back."""
    distributed_df = distribute_for_write(
        df, partition_column, {OVERWRITE_MODE_KEY: "static"}
    )
    distributed_df.write.save(
        path, storage_format, mode="overwrite", partitionBy=partition_column
    )
    # Without an explicit schema, Spark would infer the partition column's type from the directory names.
    return df.sparkSession.read.load(path, storage_format, df.schema).select(
        *quote_identifiers(df.columns)
    )
