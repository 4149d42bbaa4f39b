"""Write modes for applying a batch to a table. Each registers its operations on an open ``Change``::

    with Change(table) as change:
        upsert(change, batch, ["id"])

Batch columns are matched to the table's by name. A key with a null in any column never matches.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepstep.functions.names import quote_identifiers
from keepstep.operators.history import with_end_times
from keepstep.operators.matching import (
    match_by_keys,
    has_key,
    prefilter_by_keys,
    anti_join_large_table,
    deduplicate_by_key,
    has_same_rows,
    semi_join,
)
from keepstep.operators.measures import ProfiledFrame
from keepstep.operators.sieve import build_bloom_filter
from keepstep.operators.versions import (
    find_groups_with_stale_rows,
    collapse_overwrite_batches,
    match_stale_rows,
)
from keepstep.sinks.change import Batch, Change
from keepstep.sinks.table import Partition


def append(change: Change, batch: Batch) -> None:
    """Append all batch rows to the table."""
    change.add(batch)


def replace(change: Change, batch: Batch) -> None:
    """Overwrite the entire table with the batch."""
    change.add(batch)
    change.remove_all()


def upsert(change: Change, batch: Batch, keys: Sequence[str]) -> None:
    """Delete existing rows that match the batch's keys in any partition, and insert all batch rows.

    The batch is not deduplicated. Without ``keys`` this is an append.
    """
    _remove_keys(change, change.add(batch), keys)


def replay_upsert(
    change: Change, batch: Batch, keys: Sequence[str], *, all_read_before: bool = False
) -> None:
    """Idempotently upsert a batch that an earlier run may have partly or fully loaded.

    Rows without a key can't be matched by key, so only occurrences beyond those in the table are inserted.
    If ``all_read_before`` marks the whole batch as previously read, no file is touched unless a row has changed.
    """
    table, batch = change.table, change.prepare(batch)
    is_keyed = has_key(keys) if keys else F.lit(False)
    keyless_df = batch.rows.filter(~is_keyed)
    missing_df = keyless_df.exceptAll(
        table.read_partitions(batch.partitions).filter(~is_keyed)
    )
    if not keys or (
        all_read_before
        and has_same_rows(
            batch.rows.filter(is_keyed), semi_join(table.read(), batch, keys)
        )
    ):
        change.add(missing_df)
    else:
        upsert(
            change,
            (
                batch
                if keyless_df.isEmpty()
                else batch.rows.filter(is_keyed).union(missing_df)
            ),
            keys,
        )


def overwrite_partitions(
    change: Change, batch: Batch, keys: Sequence[str] = ()
) -> None:
    """Overwrite the partitions present in the batch, and delete rows matching its ``keys`` from all others."""
    staged_batch = change.add(batch)
    change.remove_partitions(staged_batch.partitions)
    _remove_keys(change, staged_batch, keys)


def reload_partitions(
    change: Change, rows: DataFrame, partitions: Collection[Partition]
) -> ProfiledFrame:
    """Overwrite ``partitions`` with their matching ``rows``, clearing any that have none. Return the rows added."""
    change.remove_partitions(partitions)
    return change.add(change.table.align(rows).filter(change.table.is_in(partitions)))


def append_keep_latest(
    change: Change,
    batch: Batch,
    group: Sequence[str],
    order: str,
    skip_stored: Sequence[str] = (),
) -> None:
    """Merge the batch into the table, keeping the rows with the highest ``order`` value in each group.

    Ties are all kept, so reloading a row would duplicate it. To prevent that, pass the key columns as
    ``skip_stored``: batch rows whose key and ``order`` value are already in the table are then skipped.
    """
    target_df = change.table.read()
    batch = change.settle(batch)
    if skip_stored:
        batch = change.settle(
            anti_join_large_table(batch, target_df, [order], null_safe=skip_stored)
        )
    _merge_versions(
        change,
        batch,
        find_groups_with_stale_rows(target_df.unionByName(batch.rows), group, order),
        group,
        order,
    )


def compact(change: Change, group: Sequence[str], order: str) -> None:
    """Keep the rows with the highest ``order`` value per group. Only partitions with stale rows are rewritten."""
    stale_groups = change.stage(
        find_groups_with_stale_rows(change.table.read(), group, order)
    )
    if not stale_groups.row_count:
        return
    stale_match = match_stale_rows(stale_groups, group, order)
    if change.table.partition_column:
        change.remove(stale_match)
    else:
        replace(change, stale_match.others(change.table.read()))


def delete_keys(change: Change, rows: DataFrame, keys: Sequence[str]) -> None:
    """Delete existing rows whose key appears in ``rows``, across all partitions."""
    _remove_keys(change, change.stage(change.table.align_keys(rows, keys)), keys)


def insert_missing(change: Change, batch: Batch, keys: Sequence[str]) -> None:
    """Insert one row per key not yet in the table, plus every row with a null key. Existing rows are unchanged."""
    batch = change.settle(batch)
    is_keyed = has_key(keys)
    missing_df = anti_join_large_table(batch, change.table.read(), keys).filter(
        is_keyed
    )
    change.add(
        deduplicate_by_key(missing_df, keys).unionByName(batch.rows.filter(~is_keyed))
    )


def upsert_by_delivery(
    change: Change, batch: Batch, keys: Sequence[str], delivery: str
) -> None:
    """Upsert the batch, keeping all rows with the highest ``delivery`` sequence number for each of its keys.

    The table stores that number, so deliveries may arrive late, combined or split across batches. Null
    sequence numbers sort first. Keys absent from the batch are unchanged.
    """
    batch = change.settle(batch)
    existing_df = prefilter_by_keys(change.table.read(), batch, keys).withColumn(
        "_arriving", F.lit(False)
    )
    combined_df = existing_df.unionByName(
        batch.rows.withColumn("_arriving", has_key(keys))
    )
    _merge_versions(
        change,
        batch,
        find_groups_with_stale_rows(combined_df, keys, delivery, F.col("_arriving")),
        keys,
        delivery,
    )


def overwrite_by_delivery(
    change: Change, batch: Batch, keys: Sequence[str], delivery: str
) -> None:
    """Apply ``overwrite_partitions`` for each complete ``delivery`` in ascending order, as a single write."""
    batch = change.settle(batch)
    change.add(
        collapse_overwrite_batches(
            batch.rows, keys, change.table.partition_column, delivery
        )
    )
    change.remove_partitions(change.table.partitions_of(batch.rows))
    _remove_keys(change, batch, keys)


def add_versions(
    change: Change,
    batch: DataFrame,
    keys: Sequence[str],
    valid_from: str,
    valid_to: str,
) -> None:
    """Merge the batch into an SCD Type 2 table, where each row is valid from ``valid_from`` until ``valid_to``.

    The batch must have every column except ``valid_to``, and no nulls in ``keys`` or ``valid_from``. Identical
    rows are deduplicated. A late-arriving version is inserted in time order and closes the versions preceding
    it. Only partitions in which an end time changes are rewritten, so reloading a batch is a no-op.
    """
    table = change.table
    version_columns = [name for name in table.schema.names if name != valid_to]
    batch = change.settle(batch.withColumn(valid_to, F.lit(None)))
    key_match = match_by_keys(batch, keys)
    bloom_match = None if key_match.is_broadcast else build_bloom_filter(batch, keys)
    candidates_df = bloom_match.picked(table.read()) if bloom_match else table.read()
    existing_df = key_match.picked(candidates_df).withColumn("_stored", F.lit(True))
    combined_df = existing_df.unionByName(
        batch.rows.withColumn("_stored", F.lit(False))
    )
    versions_df = combined_df.groupBy(*quote_identifiers(version_columns)).agg(
        F.max("_stored").alias("_stored"), F.max(valid_to).alias(valid_to)
    )
    history_df = change.stage(
        with_end_times(change.stage(versions_df).rows, keys, valid_from, "_end")
    ).rows

    partitions = table.partitions_of(
        history_df.filter(F.col("_stored") & ~F.col("_end").eqNullSafe(F.col(valid_to)))
    )
    needs_rewrite = table.is_in(partitions)
    inserts_df = history_df.filter(~F.col("_stored") | needs_rewrite).select(
        *quote_identifiers(version_columns), F.col("_end").alias(valid_to)
    )
    if partitions:
        # Replace every version of the batch's keys in these partitions, so the delete can match on key alone.
        # Bloom filter false positives are deleted along with them and reinserted unchanged.
        match = bloom_match or key_match
        scan_filter = match.within & needs_rewrite
        condition = [*match.condition, needs_rewrite]
        change.remove(
            dataclasses.replace(match, within=scan_filter, condition=condition)
        )
        if bloom_match:
            inserts_df = inserts_df.unionByName(
                key_match.others(candidates_df.filter(needs_rewrite))
            )
    change.add(inserts_df)


def _remove_keys(change: Change, rows: ProfiledFrame, keys: Sequence[str]) -> None:
    if keys and rows.row_count:
        change.remove(match_by_keys(rows, keys))


def _merge_versions(
    change: Change,
    batch: ProfiledFrame,
    groups_df: DataFrame,
    group: Sequence[str],
    order: str,
) -> None:
    """Add ``batch``, dropping the stale rows of the groups in ``groups_df`` from both the table and the batch."""
    stale_groups = change.stage(groups_df)
    stale_match = match_stale_rows(stale_groups, group, order)
    if not stale_groups.row_count:
        change.add(batch)
    elif change.table.partition_column:
        change.add(stale_match.others(batch.rows))
        change.remove(stale_match)
    else:
        replace(change, stale_match.others(change.table.read().unionByName(batch.rows)))
