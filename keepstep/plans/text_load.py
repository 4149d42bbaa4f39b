"""Load delimited text into a table, quarantining rejected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepstep.functions.names import column
from keepstep.plans import modes
from keepstep.sinks.change import Change
from keepstep.sinks.table import Table
from keepstep.sources.delimited import LineFormat


def load_lines(
    lines_df: DataFrame,
    line_format: LineFormat,
    table: Table,
    reject_table: Table,
    staging_database: str | None = None,
) -> None:
    """Overwrite ``table`` with the accepted lines and ``reject_table`` with the rejected ones."""
    for target, df in (
        (reject_table, line_format.rejected(lines_df)),
        (table, line_format.accepted(lines_df)),
    ):
        with Change(target, staging_database) as change:
            modes.replace(change, df)


def audit_file_counts(
    loaded_df: DataFrame, rejected_df: DataFrame, key_column: str, update_column: str
) -> DataFrame:
    """Return ``loaded_rows`` and ``rejected_rows`` per ``file_name``; they sum to the file's line count.

    ``zero_keys`` counts the rows loaded with key 0, the fallback for malformed keys; ``newest`` is the
    maximum update value loaded.
    """
    outcomes_df = loaded_df.select(
        "file_name",
        column(key_column),
        column(update_column),
        F.lit(True).alias("_loaded"),
    ).unionByName(
        rejected_df.select("file_name", F.lit(False).alias("_loaded")),
        allowMissingColumns=True,
    )
    return outcomes_df.groupBy("file_name").agg(
        F.count_if("_loaded").alias("loaded_rows"),
        F.count_if(~F.col("_loaded")).alias("rejected_rows"),
        F.count_if(column(key_column) == 0).alias("zero_keys"),
        F.max(column(update_column)).alias("newest"),
    )
