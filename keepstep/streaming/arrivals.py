"""Apply a stream's micro-batches to tables with exactly-once semantics."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from keepstep.sinks.change import Change
from keepstep.sinks.table import Table
from keepstep.sources.reference_file import read_watermark

# Any function in ``keepstep.plans.modes`` can be a handler once its remaining arguments are bound.
BatchHandler = Callable[[Change, DataFrame], None]


def apply_arrivals(
    stream_df: DataFrame,
    targets: Mapping[Table, BatchHandler],
    checkpoint: str,
    trigger_interval: str | None = None,
    staging_database: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that applies ``stream_df`` to each target table using that table's handler.

    On restart, Spark may replay the last micro-batch with the same batch ID. Each change stores that
    ID as a bookmark under ``checkpoint``, so a table skips batches it has already applied. This also
    makes appends and rows without a key idempotent, where a replay would otherwise create duplicates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        for table, handler in targets.items():
            bookmark_path = f"{checkpoint}/applied/{table.name}"
            with Change(table, staging_database) as change:
                if batch_id > int(read_watermark(table.spark, bookmark_path) or -1):
                    handler(change, batch_df)
                    change.bookmark(bookmark_path, str(batch_id))

    return start(
        stream_df.writeStream.foreachBatch(process_batch), checkpoint, trigger_interval
    )


def start(
    writer: DataStreamWriter, checkpoint: str, trigger_interval: str | None
) -> StreamingQuery:
    """Start a query that runs every ``trigger_interval`` (e.g. ``5 minutes``), or with ``availableNow`` if unset."""
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", checkpoint).start()
