"""VIP member loads, keyed by ``id``. ``vipstartdate`` is the watermark column, and its date is the partition.

A status change gives the member a new start date, so these loads move rows between partitions.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepstep.functions.names import quote_identifier
from keepstep.functions.rules import Rule
from keepstep.jobs.tables import (
    LAST_LOAD_WATERMARK,
    INITIAL_WATERMARK,
    read_table,
    table_path,
)
from keepstep.jobs.workspace import Workspace
from keepstep.operators import checks
from keepstep.operators.shaping import cast_extract, with_audit_columns
from keepstep.plans import modes
from keepstep.plans.load import Load
from keepstep.plans.settings import LoadSettings, Mode
from keepstep.plans.settings_file import read_settings, write_settings_text
from keepstep.sinks.change import Change
from keepstep.sinks.table import Table
from keepstep.sources.extract import FrameSource, Increment
from keepstep.sources.reference_file import write_reference

KEY = ("id",)
CAST_QUERY = (
    "select usrname, id, brand, viplevel, vipstatus, "
    "left(cast(vipstartdate as string), 19) as vipstartdate, "
    "left(cast(vipstartdate as string), 10) as datestamp from"
)
POSITIONAL_CAST_QUERY = (
    "select usrname as account, id, brand, viplevel, left(cast(vipstartdate as string), 19), "
    "vipstatus, to_date(vipstartdate) from"
)


def member_settings(
    workspace: Workspace, mode: Mode, target: Table | None = None
) -> LoadSettings:
    """Build the member load settings. ``target`` defaults to a copy of ``vip_target``, partitioned if ``mode`` is."""
    target = target or workspace.target(
        "vip_target", "datestamp" if mode.is_partitioned else None
    )
    return LoadSettings(
        source_table="vip_source",
        cast_query=CAST_QUERY,
        update_column="vipstartdate",
        selection_rule=Rule.TIMESTAMP,
        reference_file=(
            None if mode.overwrites else workspace.reference_file(LAST_LOAD_WATERMARK)
        ),
        mode=mode,
        primary_key=KEY,
        partition_column="datestamp",
        target_table=target.name,
    )


def sync_vip_partitioned_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert members changed since the last load, removing them from their old partitions; return the target."""
    return _run_sync(spark, data_dir, Mode.UPSERT)


def sync_vip_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all members, overwrite their partitions and delete their ids from all other partitions."""
    return _run_sync(spark, data_dir, Mode.PARTITION_OVERWRITE)


def sync_vip_keep_latest_per_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the changed members to an unpartitioned table and keep only the latest rows per id."""
    return _run_sync(spark, data_dir, Mode.KEEP_LATEST)


def sync_vip_keep_latest_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the changed members to an unpartitioned table and keep only the latest rows per day."""
    return _run_sync(spark, data_dir, Mode.KEEP_LATEST, keep_latest_by=("datestamp",))


def sync_vip_full_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an unpartitioned table with a full member extract, cast to the target schema."""
    return _run_sync(spark, data_dir, Mode.REPLACE)


def sync_by_position(
    spark: SparkSession, data_dir: str, cast_query: str = POSITIONAL_CAST_QUERY
) -> DataFrame:
    """Upsert all members that have a start date, mapping columns to the target by position.

    The load is configured by a properties file with dotted keys.
    """
    workspace = Workspace(spark, data_dir)
    settings_path = workspace.path("members.properties")
    properties = {
        "oracle.table.name": f"parquet.{quote_identifier(table_path(data_dir, 'vip_source'))}",
        "oracle.update.column": "vipstartdate",
        "oracle.data.selection.rule": "timestamp",
        "hdfs.date.file.location": workspace.reference_file(INITIAL_WATERMARK),
        "hive.query.with.columns.casted": cast_query,
        "primarykey": "id",
        "hive.partition.column": "datestamp",
        "hive.partition.flag": "true",
        "hive.overwrite.flag": "false",
        "hive.table.name.withschema": workspace.target("vip_target", "datestamp").name,
    }
    write_settings_text(spark, settings_path, properties)
    return Load(spark, read_settings(spark, settings_path)).run().table.read()


def sync_keep_latest_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the keep-latest load twice from the same watermark with the day rule. Reread rows aren't duplicated."""
    workspace = Workspace(spark, data_dir)
    load = workspace.load(
        replace(member_settings(workspace, Mode.KEEP_LATEST), selection_rule=Rule.DAY)
    )
    load.run()
    write_reference(spark, load.settings.reference_file, LAST_LOAD_WATERMARK)
    return load.run().table.read()


def redate_rows_in_place(
    spark: SparkSession, data_dir: str, start_time: str = "2024-03-20 06:00:00"
) -> DataFrame:
    """Set the start date of lapsed members to ``start_time`` by upserting into the table they are read from."""
    target = Workspace(spark, data_dir).target("vip_target", "datestamp")
    lapsed_df = target.read().filter(F.col("vipstatus") == "Lapsed")
    updated_df = lapsed_df.withColumns(
        {"vipstartdate": F.lit(start_time), "datestamp": F.lit(start_time[:10])}
    )
    with Change(target) as change:
        modes.upsert(change, updated_df, KEY)
    return target.read()


def extract_with_load_stamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all members with audit columns: the source name and a single load timestamp for the run."""
    source = FrameSource(read_table(spark, data_dir, "vip_source"))
    return with_audit_columns(
        source.extract("usrname, id, brand, viplevel, vipstatus"), "vip_source"
    )


def post_load_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the result of the pending upsert contains every batch row and has unique ids."""
    source = FrameSource(read_table(spark, data_dir, "vip_source"))
    pending_df = source.extract(
        increment=Increment("vipstartdate", Rule.TIMESTAMP, LAST_LOAD_WATERMARK)
    )
    batch_df = cast_extract(pending_df, CAST_QUERY)
    report_df = checks.upsert_checks(
        read_table(spark, data_dir, "vip_target"), batch_df, KEY, "vipstartdate"
    )
    return report_df.withColumnRenamed("distinct_keys", "distinct_ids")


def duplicate_keys_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate ids in the target and whether their rows are exact duplicates or different versions."""
    report_df = checks.find_duplicate_keys(
        read_table(spark, data_dir, "vip_target"), KEY, "datestamp", "vipstartdate"
    )
    return report_df.withColumnRenamed("newest", "newest_start")


def _run_sync(
    spark: SparkSession, data_dir: str, mode: Mode, **overrides: object
) -> DataFrame:
    workspace = Workspace(spark, data_dir)
    return (
        workspace.load(replace(member_settings(workspace, mode), **overrides))
        .run()
        .table.read()
    )
