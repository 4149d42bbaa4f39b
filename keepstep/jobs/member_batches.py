"""Jobs for the second member change feed, which lands in numbered batches with dates as strings."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepstep.functions.rules import Rule
from keepstep.functions.times import leading_day
from keepstep.jobs.member_loads import KEY
from keepstep.jobs.tables import read_table
from keepstep.jobs.workspace import Workspace
from keepstep.operators import estimates, impact
from keepstep.operators.versions import keep_latest, collapse_upsert_batches
from keepstep.plans import modes
from keepstep.plans.load import Load
from keepstep.plans.many import Outcome, apply_deliveries
from keepstep.plans.settings import LoadSettings, Mode
from keepstep.plans.upkeep import merge_small_files, snapshot_affected
from keepstep.sinks.change import Change
from keepstep.sinks.table import Table, create_database
from keepstep.sources.extract import FrameSource

LAST_LOAD_STRING_WATERMARK = "2024-03-01 09:30:00"


def with_datestamp(df: DataFrame) -> DataFrame:
    """Add ``datestamp``, the date part of ``vipstartdate``, or null if that is malformed."""
    return df.withColumn("datestamp", leading_day(F.col("vipstartdate")))


def read_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all landed rows, including ``batch_no`` and ``datestamp``."""
    return with_datestamp(read_table(spark, data_dir, "vip_batches"))


def split_by_batch(df: DataFrame) -> dict[str, DataFrame]:
    """Return one DataFrame per batch in ascending order, without ``batch_no`` and keyed like ``batch 3``."""
    batch_numbers = sorted(
        number for (number,) in df.select("batch_no").distinct().collect()
    )
    return {
        f"batch {number}": df.filter(F.col("batch_no") == number).drop("batch_no")
        for number in batch_numbers
    }


def upsert_batches(members: Table, batches_df: DataFrame) -> list[Outcome]:
    """Upsert each landed batch as a separate load, continuing after failures, and return the outcomes."""
    return apply_deliveries(
        members, split_by_batch(batches_df), partial(modes.upsert, keys=KEY)
    )


def sync_vip_string_rule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the landed rows whose start date exceeds the last watermark, using string comparison."""
    workspace = Workspace(spark, data_dir)
    settings = LoadSettings(
        source_table="vip_batches",
        select_columns="* EXCEPT (batch_no)",
        update_column="vipstartdate",
        selection_rule=Rule.STRING,
        reference_file=workspace.reference_file(LAST_LOAD_STRING_WATERMARK),
        mode=Mode.UPSERT,
        primary_key=KEY,
        partition_column="datestamp",
        target_table=workspace.target("vip_target", "datestamp").name,
    )
    return (
        Load(spark, settings, FrameSource(read_batches(spark, data_dir)))
        .run()
        .table.read()
    )


def append_unpartitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all landed rows to an unpartitioned table with a different column order."""
    target = Workspace(spark, data_dir).target("vip_target")
    with Change(target) as change:
        modes.append(change, read_batches(spark, data_dir).drop("batch_no"))
    return target.read()


def append_then_merge_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all landed rows to their partitions, compact the resulting small files, and return the target."""
    target = Workspace(spark, data_dir).target("vip_target", "datestamp")
    with Change(target) as change:
        modes.append(change, read_batches(spark, data_dir).drop("batch_no"))
    merge_small_files(target)
    return target.read()


def overwrite_batch_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the partitions present in the landed rows, without matching on id, and return the target."""
    target = Workspace(spark, data_dir).target("vip_target", "datestamp")
    with Change(target) as change:
        modes.overwrite_partitions(
            change, read_batches(spark, data_dir).drop("batch_no")
        )
    return target.read()


def delete_batch_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete members whose id is in a landed batch, rewriting only affected partitions, and return the target."""
    target = Workspace(spark, data_dir).target("vip_target", "datestamp")
    with Change(target) as change:
        modes.delete_keys(change, read_batches(spark, data_dir), KEY)
    return target.read()


def upsert_deduplicated_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only the latest landed rows per id and return the target."""
    target = Workspace(spark, data_dir).target("vip_target", "datestamp")
    latest_df = keep_latest(
        read_batches(spark, data_dir).drop("batch_no"), KEY, "vipstartdate"
    )
    with Change(target) as change:
        modes.upsert(change, latest_df, KEY)
    return target.read()


def replay_batches_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all batches against the target and return the counts after each batch.

    Only the last batch for each id affects the final state, so all batches are applied in a single write.
    """
    workspace = Workspace(spark, data_dir)
    batches_df = read_batches(spark, data_dir)
    with Change(workspace.target("vip_target", "datestamp")) as change:
        modes.upsert(
            change,
            collapse_upsert_batches(batches_df, KEY, "batch_no").drop("batch_no"),
            KEY,
        )
    counts_df = impact.replay_counts(
        workspace.read("vip_target"), batches_df, KEY, "batch_no"
    )
    return counts_df.withColumnsRenamed(
        {"new_keys": "new_ids", "distinct_keys": "distinct_ids"}
    )


def snapshot_affected_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the partitions that upserting the landed rows would rewrite to a staging database; return the copy."""
    workspace = Workspace(spark, data_dir)
    staging_db = f"{workspace.database}_staging"
    create_database(spark, staging_db, workspace.path("staging"))
    target = workspace.target("vip_target", "datestamp")
    return snapshot_affected(
        target, read_batches(spark, data_dir), KEY, f"{staging_db}.vip_target_snapshot"
    )


def upsert_partition_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run an upsert of all landed rows, counting the rows it would remove and add per partition."""
    target_df = read_table(spark, data_dir, "vip_target")
    return impact.partition_plan(
        target_df, read_batches(spark, data_dir), KEY, "datestamp"
    )


def classify_batch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each landed row with its change type: insert, update, partition move, unchanged or missing key."""
    target_df = read_table(spark, data_dir, "vip_target")
    batches_df = read_batches(spark, data_dir).select("batch_no", *target_df.columns)
    return impact.classify_rows(batches_df, target_df, KEY, "datestamp")


def approx_batch_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each batch's distinct ids and how many already exist in the target, to size its upsert."""
    target_df = read_table(spark, data_dir, "vip_target")
    overlap_df = estimates.estimate_batch_overlap(
        read_batches(spark, data_dir), target_df, KEY, "batch_no"
    )
    return overlap_df.withColumnsRenamed(
        {"approx_keys": "approx_ids", "approx_known_keys": "approx_known_ids"}
    )
