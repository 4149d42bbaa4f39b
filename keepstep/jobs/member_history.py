"""VIP member history (SCD Type 2): every version of a member with its validity period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepstep.functions.times import parse_timestamp_strict
from keepstep.jobs.member_batches import split_by_batch
from keepstep.jobs.member_loads import KEY
from keepstep.jobs.workspace import Workspace
from keepstep.operators.matching import has_key
from keepstep.plans import modes
from keepstep.sinks.change import Change
from keepstep.sinks.table import Table

TRACKED_COLUMNS = ("usrname", "id", "brand", "viplevel", "vipstartdate", "vipstatus")


def create_history_tables(workspace: Workspace) -> tuple[Table, Table]:
    """Create the empty history table, partitioned by version start month, and the table for rejected rows."""
    df = workspace.read("vip_target").select(*TRACKED_COLUMNS)
    versions_df = df.withColumns(
        {"valid_to": F.col("vipstartdate"), "start_month": F.col("vipstartdate")}
    )
    return workspace.create(
        "vip_history", versions_df.schema, "start_month"
    ), workspace.create("rejected_rows", df.schema)


def load_into_history(history: Table, rejects: Table, df: DataFrame) -> None:
    """Add the versions in ``df`` to the history. Rows without an id or a valid start time go to ``rejects``."""
    tracked_df = df.select(*TRACKED_COLUMNS)
    start_time = F.col("vipstartdate")
    is_valid = (
        has_key(KEY) & parse_timestamp_strict(start_time, fraction=False).isNotNull()
    )
    with Change(rejects) as change:
        modes.append(change, tracked_df.filter(~is_valid))
    with Change(history) as change:
        versions_df = tracked_df.filter(is_valid).withColumn(
            "start_month", F.substring(start_time, 1, 7)
        )
        modes.add_versions(change, versions_df, KEY, "vipstartdate", "valid_to")


def sync_vip_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialize the history from ``vip_target``, load each landed batch into it, and return it."""
    workspace = Workspace(spark, data_dir)
    history, rejects = create_history_tables(workspace)
    for batch_df in (
        workspace.read("vip_target"),
        *split_by_batch(workspace.read("vip_batches")).values(),
    ):
        load_into_history(history, rejects, batch_df)
    return history.read().drop("start_month")
