"""Member loads into external tables created with Hive DDL (``STORED AS``).

They use the session's Hive metastore, or a separate embedded metastore if the session has none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keepstep.jobs.member_batches import read_batches
from keepstep.jobs.member_loads import KEY, member_settings
from keepstep.jobs.workspace import Workspace
from keepstep.metastore import with_metastore
from keepstep.plans import modes
from keepstep.plans.settings import Mode
from keepstep.sinks.change import Change
from keepstep.sinks.table import Table


def create_hive_member_table(
    workspace: Workspace, partition_column: str | None = None
) -> Table:
    """Copy ``vip_target`` into a new external Hive table stored as ORC."""
    df = workspace.read("vip_target")
    table_name = f"{workspace.database}.vip_target"
    location = workspace.path("external/vip_target")
    table = Table.create(
        workspace.spark,
        table_name,
        df.schema,
        partition_column,
        "orc",
        location,
        hive_syntax=True,
    )
    table.append(df)
    return table


def sync_hive_format_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the changed members into a partitioned Hive table, repair its partitions, and return it."""
    workspace = Workspace(with_metastore(spark), data_dir)
    table = (
        workspace.load(
            member_settings(
                workspace, Mode.UPSERT, create_hive_member_table(workspace, "datestamp")
            )
        )
        .run()
        .table
    )
    workspace.spark.catalog.recoverPartitions(table.name)
    return table.read()


def sync_hive_reload_then_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully reload an unpartitioned Hive table, then append the landed rows and keep the latest per id."""
    workspace = Workspace(with_metastore(spark), data_dir)
    table = (
        workspace.load(
            member_settings(
                workspace, Mode.REPLACE, create_hive_member_table(workspace)
            )
        )
        .run()
        .table
    )
    with Change(table) as change:
        modes.append_keep_latest(
            change,
            read_batches(workspace.spark, data_dir).drop("batch_no"),
            KEY,
            "vipstartdate",
        )
    return table.read()
