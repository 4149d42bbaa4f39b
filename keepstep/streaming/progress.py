"""Running metrics for a streaming load, used for monitoring and for choosing a selection rule."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keepstep.functions.names import column
from keepstep.plans import modes
from keepstep.session import bind_to_session, clone_session
from keepstep.sinks.change import Change
from keepstep.sinks.table import Table
from keepstep.streaming.arrivals import start

# The state is one row per table partition, merged from map-side partial aggregates. The cluster's default
# number of shuffle partitions would only create thousands of empty state files in every micro-batch.
_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "8"}


def partition_progress(
    df: DataFrame, partition_column: str, update_column: str, commit_column: str
) -> DataFrame:
    """Compute ``row_count``, ``late_rows``, the ``newest`` update time and the ``last_commit`` per partition.

    A row is late if its commit date is after its update date. No watermark is set, because it
    would drop the late rows that need to be counted.
    """
    is_late = column(commit_column).cast("date") > column(update_column).cast("date")
    return df.groupBy(column(partition_column)).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_late).alias("late_rows"),
        F.max(column(update_column)).alias("newest"),
        F.max(column(commit_column)).alias("last_commit"),
    )


def start_metrics_stream(
    metrics_df: DataFrame,
    table: Table,
    checkpoint: str,
    trigger_interval: str | None = None,
    staging_database: str | None = None,
) -> StreamingQuery:
    """Start a query that keeps ``table`` in sync with the small streaming aggregate ``metrics_df``.

    The totals are held in Spark's state store and each batch overwrites the table, so replays are idempotent.
    """

    def write_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with Change(table, staging_database) as change:
            modes.replace(change, batch_df)

    stream_df = bind_to_session(
        metrics_df, clone_session(metrics_df.sparkSession, _STATE_SETTINGS)
    )
    return start(
        stream_df.writeStream.outputMode("complete").foreachBatch(write_batch),
        checkpoint,
        trigger_interval,
    )
