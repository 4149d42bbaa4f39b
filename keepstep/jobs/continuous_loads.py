"""Streaming loads. Each job processes all available files of a source table, then returns the stored result.

The ``start_`` functions start the streaming queries. A query restarted from the same checkpoint resumes
where it stopped, without losing or duplicating rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keepstep.functions.times import day_text
from keepstep.jobs import audit_loads, member_loads
from keepstep.jobs.member_batches import with_datestamp
from keepstep.jobs.member_files import MEMBER_LINE_FORMAT
from keepstep.jobs.tables import stream_table
from keepstep.jobs.workspace import Workspace
from keepstep.operators.measures import profile_frame
from keepstep.plans import modes
from keepstep.plans.text_load import audit_file_counts
from keepstep.sinks.change import Change
from keepstep.sinks.table import Table
from keepstep.streaming.arrivals import apply_arrivals
from keepstep.streaming.progress import start_metrics_stream, partition_progress


def start_member_upsert(
    stream_df: DataFrame, target: Table, checkpoint: str
) -> StreamingQuery:
    """Upsert streamed member rows, keeping each id's highest ``batch_no`` regardless of arrival order."""
    upsert = partial(
        modes.upsert_by_delivery, keys=member_loads.KEY, delivery="batch_no"
    )
    return apply_arrivals(with_datestamp(stream_df), {target: upsert}, checkpoint)


def start_member_overwrite(
    stream_df: DataFrame, target: Table, checkpoint: str
) -> StreamingQuery:
    """Overwrite each batch's partitions and delete its ids from all others. Batches must arrive complete."""
    overwrite = partial(
        modes.overwrite_by_delivery, keys=member_loads.KEY, delivery="batch_no"
    )
    return apply_arrivals(with_datestamp(stream_df), {target: overwrite}, checkpoint)


def start_member_keep_latest(
    stream_df: DataFrame, target: Table, checkpoint: str
) -> StreamingQuery:
    """Append streamed member rows and keep the latest per id, so late data never replaces a newer row."""
    keep_latest = partial(
        modes.append_keep_latest, group=member_loads.KEY, order="vipstartdate"
    )
    return apply_arrivals(
        with_datestamp(stream_df).drop("batch_no"), {target: keep_latest}, checkpoint
    )


def start_audit_append(
    stream_df: DataFrame, target: Table, checkpoint: str
) -> StreamingQuery:
    """Append each audit entry, however late, to its date partition unless its id is already in the target."""

    def insert_new_entries(change: Change, batch_df: DataFrame) -> None:
        # Source files are immutable, so only the new entries need to be staged.
        modes.insert_missing(change, profile_frame(batch_df), audit_loads.KEY_COLUMNS)

    return apply_arrivals(
        audit_loads.to_target_schema(stream_df),
        {target: insert_new_entries},
        checkpoint,
    )


def start_line_ingest(
    lines_df: DataFrame, members: Table, rejects: Table, checkpoint: str
) -> StreamingQuery:
    """Append parsed export lines with their file name to ``members``, and rejected lines to ``rejects``."""
    writers = {
        members: lambda change, df: modes.append(
            change, MEMBER_LINE_FORMAT.accepted(df, "file_name")
        ),
        rejects: lambda change, df: modes.append(
            change, MEMBER_LINE_FORMAT.rejected(df)
        ),
    }
    return apply_arrivals(lines_df, writers, checkpoint)


def create_members_with_batch_no(workspace: Workspace) -> Table:
    """Create the member table with an extra ``batch_no`` column, which is null for the initial rows."""
    df = workspace.read("vip_target").withColumn("batch_no", F.lit(None).cast("int"))
    return workspace.store("vip_target", df, "datestamp")


def read_members_with_batch_no(members: Table) -> DataFrame:
    """Read a table created by ``create_members_with_batch_no``, with ``batch_no`` as the last column."""
    return members.read().selectExpr("* EXCEPT (batch_no)", "batch_no")


def stream_vip_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a streaming upsert of the landed batches and return the target."""
    workspace = Workspace(spark, data_dir)
    stream_df = stream_table(spark, data_dir, "vip_batches")
    target = create_members_with_batch_no(workspace)
    start_member_upsert(
        stream_df, target, workspace.path("checkpoint")
    ).awaitTermination()
    return read_members_with_batch_no(target)


def stream_vip_partition_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed batches, overwriting their date partitions, and return the target."""
    workspace = Workspace(spark, data_dir)
    df = stream_table(spark, data_dir, "vip_batches", batch_bytes=None)
    target = create_members_with_batch_no(workspace)
    start_member_overwrite(df, target, workspace.path("checkpoint")).awaitTermination()
    return read_members_with_batch_no(target)


def stream_vip_keep_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream into an unpartitioned table, keeping the latest rows per member, and return the table."""
    workspace = Workspace(spark, data_dir)
    stream_df = stream_table(spark, data_dir, "vip_batches")
    target = workspace.target("vip_target")
    start_member_keep_latest(
        stream_df, target, workspace.path("checkpoint")
    ).awaitTermination()
    return target.read()


def stream_audit_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the audit entries, appending those missing from the warehouse, and return the target."""
    workspace = Workspace(spark, data_dir)
    stream_df = stream_table(spark, data_dir, "audit_source")
    target = workspace.target("audit_target", "datestamp")
    start_audit_append(
        stream_df, target, workspace.path("checkpoint")
    ).awaitTermination()
    return target.read()


def stream_vip_text_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the export lines as a stream and return the loaded and rejected row counts per file."""
    workspace = Workspace(spark, data_dir)
    lines_df = stream_table(spark, data_dir, "vip_lines")
    members = workspace.create(
        "members",
        MEMBER_LINE_FORMAT.accepted(lines_df, "file_name").schema,
        "datestamp",
    )
    rejects = workspace.create("rejected_lines", lines_df.schema)
    start_line_ingest(
        lines_df, members, rejects, workspace.path("checkpoint")
    ).awaitTermination()
    report_df = audit_file_counts(members.read(), rejects.read(), "id", "vipstartdate")
    return report_df.withColumnsRenamed(
        {"zero_keys": "zero_ids", "newest": "newest_start"}
    )


def stream_load_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream daily counts of total and late audit entries, and return the stored metrics."""
    workspace = Workspace(spark, data_dir)
    stream_df = stream_table(spark, data_dir, "audit_source").withColumn(
        "datestamp", day_text(F.col("created"))
    )
    progress_df = partition_progress(stream_df, "datestamp", "created", "committed_at")
    metrics_df = progress_df.withColumnRenamed("newest", "newest_created")
    table = workspace.create("load_progress", metrics_df.schema)
    start_metrics_stream(
        metrics_df, table, workspace.path("checkpoint")
    ).awaitTermination()
    return table.read()
