"""Audit trail loads, keyed by ``audit_id``, incremental on ``created`` and partitioned by creation date."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepstep.functions.rules import Rule
from keepstep.functions.times import day_text, month_text
from keepstep.jobs.tables import LAST_LOAD_WATERMARK, INITIAL_WATERMARK
from keepstep.jobs.workspace import Workspace
from keepstep.plans.repeated import catch_up, replay_schedule
from keepstep.plans.settings import LoadSettings, Mode
from keepstep.plans.upkeep import backfill_days, repair_drift
from keepstep.sinks.folders import export_folders

KEY_COLUMNS = ("audit_id",)
SELECT_COLUMNS = (
    "audit_id, username, created, created_by, internal_message, external_message, locked_until, "
    "category, unlock_by, brand, audit_created_by_module"
)
CAST_QUERY = "select *, cast(cast(created as date) as string) as datestamp from"

SCHEDULE = tuple(datetime(2024, 3, day) for day in (5, 9, 13, 17, 21))
BACKFILL_DAYS = (
    date(2023, 12, 2),
    date(2024, 1, 17),
    *(date(2024, 2, day) for day in range(1, 8)),
)


def to_target_schema(source_df: DataFrame) -> DataFrame:
    """Convert source records to the target table's schema."""
    return source_df.drop("committed_at").withColumn(
        "datestamp", day_text(F.col("created"))
    )


def nightly_settings(workspace: Workspace, watermark: str) -> LoadSettings:
    """Build settings for the nightly load into the workspace's ``audit_target``, starting from ``watermark``."""
    return LoadSettings(
        source_table="audit_source",
        select_columns=SELECT_COLUMNS,
        cast_query=CAST_QUERY,
        update_column="created",
        selection_rule=Rule.TIMESTAMP,
        reference_file=workspace.reference_file(watermark),
        mode=Mode.UPSERT,
        primary_key=KEY_COLUMNS,
        partition_column="datestamp",
        target_table=f"{workspace.database}.audit_target",
    )


def sync_audit_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert records created since the last load and return the target."""
    return _run_sync(spark, data_dir)


def sync_audit_day_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert from the start of the last load's day to capture that day's late-arriving and updated records."""
    return _run_sync(spark, data_dir, selection_rule=Rule.DAY)


def sync_audit_month_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert from the start of the month. The last load ran on the 1st, so the previous month is used."""
    return _run_sync(spark, data_dir, selection_rule=Rule.MONTH)


def sync_keyless_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append records created since the last load. With no primary key, existing rows are not read or replaced."""
    return _run_sync(spark, data_dir, primary_key=())


def sync_audit_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the database and external target table, load all dated records and return the target."""
    workspace = Workspace(spark, data_dir)
    settings = replace(
        nightly_settings(workspace, INITIAL_WATERMARK),
        target_table=f"{workspace.database}_lake.audit_target",
        target_database_location=workspace.path("lake"),
        target_location=workspace.path("external/audit_target"),
    )
    return workspace.load(settings).run().table.read()


def sync_scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay a load every four days into an empty target and report loaded and missed rows per run."""
    workspace = Workspace(spark, data_dir)
    settings = nightly_settings(workspace, LAST_LOAD_WATERMARK)
    return replay_schedule(
        settings, workspace.read("audit_source"), "committed_at", SCHEDULE
    )


def catch_up_in_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full history into an empty target in 30-day batches and report on each batch."""
    workspace = Workspace(spark, data_dir)
    report_df = catch_up(
        workspace.load(nightly_settings(workspace, INITIAL_WATERMARK)),
        timedelta(days=30),
    )
    return report_df.withColumnsRenamed(
        {"slice_no": "round_no", "earliest": "first_created"}
    )


def backfill_named_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload only the ``BACKFILL_DAYS`` partitions from the source and return the target."""
    workspace = Workspace(spark, data_dir)
    workspace.target("audit_target", "datestamp")
    return backfill_days(
        workspace.load(nightly_settings(workspace, LAST_LOAD_WATERMARK)), BACKFILL_DAYS
    ).read()


def repair_drifted_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite only the drifted partitions so the target matches a full reload, and report those partitions."""
    workspace = Workspace(spark, data_dir)
    return repair_drift(
        workspace.target("audit_target", "datestamp"),
        to_target_schema(workspace.read("audit_source")),
    )


def export_audit_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the target as one ORC directory per day, then overwrite that export with the source data."""
    workspace = Workspace(spark, data_dir)
    export_folders(
        workspace.read("audit_target"), workspace.path("export"), "datestamp"
    )
    return export_folders(
        to_target_schema(workspace.read("audit_source")),
        workspace.path("export"),
        "datestamp",
    )


def read_target_partition(
    spark: SparkSession, data_dir: str, day: str = "2024-02-06"
) -> DataFrame:
    """Read one daily partition of the target, scanning only that partition's files."""
    return (
        Workspace(spark, data_dir)
        .target("audit_target", "datestamp")
        .read_partitions([day])
    )


def relayout_target_by_month(
    spark: SparkSession,
    data_dir: str,
    storage_format: str = "parquet",
    partition_column: str = "monthstamp",
) -> DataFrame:
    """Copy the daily-partitioned ORC table to a new external table partitioned by the month of ``created``."""
    workspace = Workspace(spark, data_dir)
    daily_table = workspace.target("audit_target", "datestamp")
    monthly_df = daily_table.read().withColumn(
        partition_column, month_text(F.col("created"))
    )
    location = workspace.path("external/audit_monthly")
    return workspace.store(
        "audit_monthly", monthly_df, partition_column, storage_format, location
    ).read()


def _run_sync(spark: SparkSession, data_dir: str, **overrides: object) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    workspace.target("audit_target", "datestamp")
    return (
        workspace.load(
            replace(nightly_settings(workspace, LAST_LOAD_WATERMARK), **overrides)
        )
        .run()
        .table.read()
    )
