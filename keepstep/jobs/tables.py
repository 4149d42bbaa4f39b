"""Schemas and readers for the jobs' input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_AUDIT_DDL = (
    "audit_id bigint, username string, created timestamp_ntz, created_by string, internal_message string, "
    "external_message string, locked_until timestamp_ntz, category string, unlock_by string, brand string, "
    "audit_created_by_module string"
)
_MEMBER_DDL = "usrname string, id bigint, brand string, viplevel string"
_WALLET_DDL = (
    "id bigint, currency string, balance decimal(18,2), bonus_rate decimal(4,2), frozen boolean, "
    "change_no bigint, change_epoch double, book_month int"
)

SCHEMAS = {
    "audit_source": f"{_AUDIT_DDL}, committed_at timestamp_ntz",
    "audit_target": f"{_AUDIT_DDL}, datestamp string",
    "vip_source": f"{_MEMBER_DDL}, vipstatus string, vipstartdate timestamp_ntz",
    "vip_target": f"{_MEMBER_DDL}, vipstartdate string, vipstatus string, datestamp string",
    "vip_batches": f"batch_no int, {_MEMBER_DDL}, vipstatus string, vipstartdate string",
    "vip_lines": "line_id bigint, file_name string, raw_line string",
    "wallet_source": f"{_WALLET_DDL}, turnover decimal(38,10)",
    "wallet_target": _WALLET_DDL,
    "load_settings": (
        "load_name string, source_table string, select_columns string, primary_key string, "
        "partition_column string, update_column string, update_column_type string, selection_rule string, "
        "overwrite_flag string, partition_flag string, reference_file string, cast_query string, "
        "storage_format string, target_table string"
    ),
    "reference_files": "file_path string, file_text string",
}

# The high watermark of the last completed load, and the initial watermark for a new load.
LAST_LOAD_WATERMARK = "2024-03-01 09:30:00.25"
INITIAL_WATERMARK = "1971-01-01 00:00:00.0"


def table_path(data_dir: str, name: str) -> str:
    """Return the table's path, which is either a Parquet file or a directory of Parquet files."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = 1 << 40
) -> DataFrame:
    """Read the table's files as a stream.

    A backlog is committed in micro-batches of about ``batch_bytes``, or all at once if that is ``None``.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if batch_bytes:
        reader = reader.option("maxBytesPerTrigger", batch_bytes)
    # The streaming file source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))
