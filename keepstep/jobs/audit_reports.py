"""Read-only reports on the audit trail's source and target tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keepstep.functions.rules import Rule
from keepstep.jobs.audit_loads import (
    CAST_QUERY,
    KEY_COLUMNS,
    SELECT_COLUMNS,
    to_target_schema,
)
from keepstep.jobs.tables import LAST_LOAD_WATERMARK, read_table
from keepstep.operators import estimates, reconcile
from keepstep.operators.shaping import cast_extract, first_rows
from keepstep.operators.versions import keep_latest
from keepstep.sources.extract import UPDATE_VALUE, FrameSource, Increment


def preview_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten earliest records pending for the next load, in the target schema."""
    source = FrameSource(read_table(spark, data_dir, "audit_source"))
    pending_df = source.extract(
        SELECT_COLUMNS, Increment("created", Rule.TIMESTAMP, LAST_LOAD_WATERMARK)
    )
    return first_rows(
        cast_extract(pending_df.drop(UPDATE_VALUE), CAST_QUERY),
        10,
        ["created", *KEY_COLUMNS],
    )


def latest_audit_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest records for each account and brand, including ties."""
    audit_df = read_table(spark, data_dir, "audit_source").drop("committed_at")
    return keep_latest(audit_df, ["username", "brand"], "created")


def reconcile_audit_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that are missing, extra, changed or duplicated in the target."""
    return reconcile.compare_rows(
        *_read_source_and_target(spark, data_dir), KEY_COLUMNS
    )


def reconcile_partition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare source and target row counts and latest timestamps for each daily partition."""
    source_df, target_df = _read_source_and_target(spark, data_dir)
    return reconcile.compare_partition_counts(
        to_target_schema(source_df), target_df, KEY_COLUMNS, "datestamp", "created"
    )


def late_rows_missed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving records missed by the last load, each with the narrowest reload that recovers it."""
    source_df, target_df = _read_source_and_target(spark, data_dir)
    timestamps_df = source_df.select(*KEY_COLUMNS, "created", "committed_at")
    return reconcile.find_missed_rows(
        timestamps_df, target_df, KEY_COLUMNS, "created", LAST_LOAD_WATERMARK
    )


def late_commit_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-committed records that each time-based rule could miss, per source application."""
    audit_df = read_table(spark, data_dir, "audit_source")
    return reconcile.count_rows_at_risk(
        audit_df, "created", "committed_at", ["audit_created_by_module"]
    )


def approx_partition_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row count with approximate distinct ids per target partition, as a cheap check for duplicate loads."""
    return estimates.estimate_partition_key_counts(
        read_table(spark, data_dir, "audit_target"), KEY_COLUMNS, "datestamp"
    )


def approx_extract_split_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id boundaries that split the source into 16 roughly equal ranges for parallel extraction."""
    bounds_df = estimates.compute_split_bounds(
        read_table(spark, data_dir, "audit_source"), "audit_id", 16
    )
    return bounds_df.withColumnRenamed("upper_key", "upper_id")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the accounts with at least 1% of all records, along with their estimated row counts."""
    return estimates.find_hot_keys(
        read_table(spark, data_dir, "audit_source"), "username", share=0.01
    )


def _read_source_and_target(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "audit_source"), read_table(
        spark, data_dir, "audit_target"
    )
