"""Jobs that operate on all loads configured in the ``load_settings`` table and their watermark files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepstep.bounded import local_frame
from keepstep.functions.rules import Rule
from keepstep.functions.times import parse_timestamp_strict
from keepstep.jobs.tables import read_table
from keepstep.jobs.workspace import Workspace
from keepstep.plans.dry_run import check_settings, summarize_pending_rows
from keepstep.plans.many import OUTCOME_COLUMNS, run_loads
from keepstep.plans.upkeep import rebuild_reference
from keepstep.session import create_tuned_session
from keepstep.sources import small_files
from keepstep.sources.extract import FrameSource
from keepstep.sources.reference_file import read_watermark

# The partition column and storage format of each warehouse table that exists before the loads run.
WAREHOUSE_TABLES = {
    "lake.audit_target": ("datestamp", "orc"),
    "lake.vip_target": ("datestamp", "orc"),
    "lake.wallet_target": ("book_month", "parquet"),
}


def validate_load_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each configured load and return its mode or its first validation error."""
    return check_settings(*_read_config_tables(spark, data_dir))


def pending_rows_time_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lower bound, pending row count and latest pending timestamp for each time-based audit load."""
    settings_df, watermarks_df = _read_config_tables(spark, data_dir)
    audit_settings_df = settings_df.filter(F.col("source_table") == "audit_source")
    source_df = read_table(spark, data_dir, "audit_source")
    rules = [rule for rule in Rule if rule.is_time]
    return summarize_pending_rows(
        audit_settings_df, watermarks_df, source_df, "created", rules
    ).drop("well_formed")


def pending_rows_number_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lower bound and pending row count for each numeric wallet load.

    A malformed watermark is reported as a full reload.
    """
    settings_df, watermarks_df = _read_config_tables(spark, data_dir)
    wallet_settings_df = settings_df.filter(F.col("source_table") == "wallet_source")
    source_df = read_table(spark, data_dir, "wallet_source")
    by_counter_df, by_epoch_df = (
        summarize_pending_rows(
            wallet_settings_df, watermarks_df, source_df, update_column, [rule]
        )
        .withColumn("lower_bound", F.col("lower_bound").cast("double"))
        .drop("newest_pending")
        for update_column, rule in (
            ("change_no", Rule.INT),
            ("change_epoch", Rule.DOUBLE),
        )
    )
    return by_counter_df.unionByName(by_epoch_df)


def rebuild_reference_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each target table's watermark file from its maximum update value and return the stored values."""
    workspace = Workspace(spark, data_dir)
    vip_start = F.col("vipstartdate")
    update_values = {
        "audit_target": (F.col("created"), Rule.TIMESTAMP),
        "vip_target": (
            F.when(
                parse_timestamp_strict(vip_start, fraction=False).isNotNull(), vip_start
            ),
            Rule.STRING,
        ),
        "wallet_target": (F.col("change_no"), Rule.INT),
    }
    report_rows = []
    for table, (update_value, rule) in update_values.items():
        path = workspace.path(f"state/{table}.txt")
        rebuild_reference(workspace.read(table), update_value, rule, path)
        report_rows.append((table, read_watermark(spark, path)))
    return local_frame(
        spark, report_rows, "target_table string, reference_value string"
    )


def sync_all_configured_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all configured loads in name order and report each outcome.

    Loads with the same target update that table sequentially. Each load gets its own copy of its
    watermark file, because sharing one would make it skip the rows processed by the previous load.
    """
    workspace = Workspace(create_tuned_session(spark), data_dir)
    for table_name, layout in WAREHOUSE_TABLES.items():
        workspace.store(
            _to_workspace_table_name(table_name),
            workspace.read(table_name.partition(".")[2]),
            *layout,
        )

    settings_df, watermarks_df = _read_config_tables(spark, data_dir)
    loads_df = settings_df.join(
        watermarks_df, F.col("reference_file") == F.col("file_path"), "left"
    ).orderBy("load_name")
    raw_settings = {}
    for index, row in enumerate(loads_df.toLocalIterator()):
        watermark_path = workspace.path(f"state/{index}.txt")
        if row.file_text is not None:
            small_files.write_text(spark, watermark_path, row.file_text)
        target_table = (
            row.target_table
            and f"{workspace.database}.{_to_workspace_table_name(row.target_table)}"
        )
        raw_settings[row.load_name] = row.asDict() | {
            "reference_file": watermark_path,
            "target_table": target_table,
        }

    outcomes = run_loads(
        workspace.spark,
        raw_settings,
        lambda _, settings: FrameSource(workspace.read(settings.source_table)),
    )
    return local_frame(spark, outcomes, OUTCOME_COLUMNS)


def _read_config_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "load_settings"), read_table(
        spark, data_dir, "reference_files"
    )


def _to_workspace_table_name(table_name: str) -> str:
    """Flatten a qualified target table name for use in a workspace, which has a single database."""
    return table_name.replace(".", "__")
