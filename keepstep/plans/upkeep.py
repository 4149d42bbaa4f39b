"""Table maintenance for incremental loads: backfills, drift repair, delete propagation and file compaction."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from datetime import date, datetime, time, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepstep.bounded import collect_at_most, local_frame
from keepstep.functions.names import column
from keepstep.functions.rules import Rule
from keepstep.operators.matching import match_by_keys, flag_matching_keys
from keepstep.operators.reconcile import find_deleted_keys, find_drifted_partitions
from keepstep.plans import modes
from keepstep.plans.load import Load
from keepstep.plans.settings import SettingsError
from keepstep.session import (
    get_conf_bytes,
    bind_to_session,
    create_skew_join_session,
    checkpoint_frame,
)
from keepstep.sinks.change import Change
from keepstep.sinks.layout import ADVISORY_PARTITION_SIZE_KEY, WriteDistribution
from keepstep.sinks.table import MAX_PARTITIONS, Table
from keepstep.sources.extract import Increment
from keepstep.sources.reference_file import write_reference

_ONE_DAY = timedelta(days=1)


def backfill_days(load: Load, days: Collection[date]) -> Table:
    """Reload the given days of a target that is partitioned by the date of its update column.

    Only those days are extracted. A day with no source rows is cleared. All other partitions and
    the watermark are unchanged.
    """
    settings = load.settings
    if not settings.mode.is_partitioned or not settings.update_column:
        raise SettingsError(
            "partition_column",
            "a backfill needs a partitioned load with an update column",
        )
    if not days:
        raise ValueError("a backfill needs at least one day")
    backfill_df = reduce(
        DataFrame.union,
        (
            load.batch(day_range)
            for day_range in _iter_day_ranges(settings.update_column, set(days))
        ),
    )
    table = load.open_target(backfill_df)
    with Change(table, settings.staging_database) as change:
        modes.reload_partitions(
            change,
            load.named_for(table, backfill_df),
            [day.isoformat() for day in days],
        )
    return table


def repair_drift(
    table: Table, source_df: DataFrame, staging_database: str | None = None
) -> DataFrame:
    """Reconcile ``table`` with ``source_df`` by overwriting only the partitions whose content differs.

    Returns one row per repaired partition: the partition, ``rows_before``, ``rows_after`` and ``effect``,
    which is ``created``, ``emptied`` or ``rewritten``.
    """
    if not (partition_column := table.partition_column):
        raise SettingsError(
            "partition_column",
            f"{table.name} has no partitions to compare; replace it instead",
        )
    with Change(table, staging_database) as change:
        drifted_df = checkpoint_frame(
            find_drifted_partitions(
                table.align(source_df), change.table.read(), partition_column
            )
        )
        # The reload rereads the source, which may have changed, so the report counts the rows actually written.
        reloaded = modes.reload_partitions(
            change, source_df, table.partitions_of(drifted_df)
        )
        counts_df = drifted_df.select(
            column(partition_column), "target_rows", F.lit(0).alias("stored")
        )
        counts_df = counts_df.union(
            reloaded.rows.select(column(partition_column), F.lit(0), F.lit(1))
        )
        rows_before = F.sum("target_rows")
        rows_after = F.sum("stored")
        effect = (
            F.when(rows_before == 0, "created")
            .when(rows_after == 0, "emptied")
            .otherwise("rewritten")
        )
        metrics = (
            rows_before.alias("rows_before"),
            rows_after.alias("rows_after"),
            effect.alias("effect"),
        )
        return checkpoint_frame(
            counts_df.groupBy(column(partition_column)).agg(*metrics)
        )


def purge_deleted(
    table: Table,
    source_df: DataFrame,
    keys: Sequence[str],
    staging_database: str | None = None,
) -> None:
    """Delete rows whose key is no longer in ``source_df``. The source is scanned once, for its key columns only."""
    with Change(table, staging_database) as change:
        modes.delete_keys(
            change,
            find_deleted_keys(
                table.align_keys(source_df, keys), change.table.read(), keys
            ),
            keys,
        )


def merge_small_files(
    table: Table, small_bytes: int | None = None, staging_database: str | None = None
) -> DataFrame:
    """Compact partitions that have multiple files smaller than ``small_bytes``, typically from frequent appends.

    The threshold defaults to an eighth of the advisory partition size, since a full task's rows shrink when
    encoded. The data is unchanged. Returns ``partition``, ``files_before`` and ``files_after`` for each
    compacted partition.
    """
    is_small = F.col("file_size") < (
        small_bytes or get_conf_bytes(table.spark, ADVISORY_PARTITION_SIZE_KEY) // 8
    )
    with Change(table, staging_database) as change:
        counts_df = (
            table.files()
            .groupBy("partition")
            .agg(F.count("*").alias("files"), F.count_if(is_small).alias("small"))
        )
        fragmented_df = counts_df.filter(F.col("small") > 1).drop("small")
        file_counts = dict(
            collect_at_most(
                fragmented_df, MAX_PARTITIONS, f"partitions in {table.name}"
            )
        )
        files_before = {
            name: file_counts[name] for name in file_counts.keys() & table.partitions()
        }
        change.remove_partitions(files_before)
        change.add(
            change.prepare(
                table.read_partitions(files_before), WriteDistribution.FEWEST_FILES
            )
        )
    files_after = dict(
        collect_at_most(
            table.files().groupBy("partition").count(), MAX_PARTITIONS, "partitions"
        )
    )
    report = [
        (name, file_count, files_after.get(name, 0))
        for name, file_count in files_before.items()
    ]
    return local_frame(
        table.spark, report, "partition string, files_before bigint, files_after bigint"
    )


def snapshot_affected(
    table: Table, batch: DataFrame, keys: Sequence[str], snapshot_table: str
) -> DataFrame:
    """Copy every partition in which upserting ``batch`` would replace rows into ``snapshot_table``.

    Rows that would be replaced are flagged ``superseded``. An existing snapshot with that name is overwritten.
    """
    matched_df = match_by_keys(batch, keys).tally(table.read(), table.partition_column)
    affected_df = table.read_partitions(table.partitions_of(matched_df))
    flagged_df = bind_to_session(
        flag_matching_keys(affected_df, batch, keys, "superseded"),
        create_skew_join_session(table.spark),
    )
    flagged_df.write.saveAsTable(snapshot_table, format="orc", mode="overwrite")
    table.spark.catalog.refreshTable(snapshot_table)
    return table.spark.table(snapshot_table)


def recover_partitions(table: Table) -> DataFrame:
    """Register partition directories that were written directly to the table's location.

    Returns one row per non-empty partition: the partition, whether this call ``recovered`` it, and its
    ``row_count``. An unpartitioned table needs no repair and returns one row without a partition column.
    """
    is_recovered = (~table.is_in(table.partitions())).alias("recovered")
    table.repair()
    partition_columns = (
        [column(table.partition_column)] if table.partition_column else []
    )
    return (
        table.read()
        .groupBy(*partition_columns, is_recovered)
        .agg(F.count("*").alias("row_count"))
    )


def rebuild_reference(
    df: DataFrame, update_value: Column, rule: Rule, path: str
) -> None:
    """Write the maximum update value in ``df`` to a watermark file. Nothing is written if there is no value."""
    watermark = df.agg(rule.next_reference(update_value)).first()[0]
    if watermark is not None:
        write_reference(df.sparkSession, path, watermark)


def restore_watermark(load: Load) -> None:
    """Rebuild an incremental load's watermark file from the update values in its target table."""
    settings = load.settings
    if settings.mode.overwrites:
        raise SettingsError("reference", "a full load has no reference value")
    load.resume()
    update_value = column(settings.update_column)
    rebuild_reference(
        load.target().read(),
        update_value,
        settings.selection_rule,
        settings.reference_file,
    )


def _iter_day_ranges(update_column: str, days: set[date]) -> Iterator[Increment]:
    """Yield one increment per range of consecutive days, so the source receives simple range predicates."""
    start_days = sorted(day for day in days if day - _ONE_DAY not in days)
    end_days = sorted(day for day in days if day + _ONE_DAY not in days)
    for start, end in zip(start_days, end_days, strict=True):
        lower_bound = datetime.combine(start - _ONE_DAY, time.max)
        upper_bound = datetime.combine(end + _ONE_DAY, time.min)
        yield Increment(
            update_column,
            Rule.TIMESTAMP,
            lower_bound.isoformat(" "),
            upper_bound.isoformat(" "),
        )
