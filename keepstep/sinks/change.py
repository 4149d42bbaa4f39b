"""A resumable change to a table, consisting of deletes, inserts and bookmark updates."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from types import TracebackType

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keepstep.operators.key_blocks import KeyBlocks
from keepstep.operators.matching import Match, match_by_keys
from keepstep.operators.measures import ProfiledFrame, profile_frame
from keepstep.session import bind_to_session, create_skew_join_session
from keepstep.sinks import journal
from keepstep.sinks.journal import JournalEntry, Step, StepListener
from keepstep.sinks.layout import WriteDistribution, Writer
from keepstep.sinks.staging import StagedFiles, StagedTable, StagingArea
from keepstep.sinks.table import Partition, Table

# A plain DataFrame is read once, into a staging table. A ProfiledFrame's rows can't change, so it is safe to reread.
Batch = DataFrame | ProfiledFrame


class Change:
    """Context manager that collects changes to a table and commits them on exit::

        with Change(table) as change:
            batch = change.add(df)
            change.remove(match_by_keys(batch, ["id"]))

    Deletes only apply to pre-existing rows. Partitions with deletes are rewritten in a single job,
    insert-only partitions get new files, and all others are untouched. Rows are written once, as
    staged files that the commit then moves into the table.

    If the block raises, the table is unchanged. If the commit is interrupted, the next ``Change``
    on the table completes it first. Concurrent writers to the same table are not supported.
    """

    def __init__(
        self,
        table: Table,
        staging_database: str | None = None,
        on_step: StepListener = journal.log_step,
    ) -> None:
        self.table = table.seen_from(create_skew_join_session(table.spark))
        self.committed: JournalEntry | None = None
        self._target = table
        self._staging = StagingArea.open(self.table, staging_database)
        # Write with the caller's size settings, since the small tasks used for joins would produce small files.
        self._writer = Writer(table.spark)
        self._on_step = on_step
        self._batches: set[str] = set()
        self._added: list[StagedFiles] = []
        self._cleared: set[Partition] = set()
        self._removal: Match | None = None
        self._bookmarks: dict[str, str] = {}

    def __enter__(self) -> Change:
        journal.resume(self._target, self._on_step)
        return self

    def __exit__(
        self,
        kind: type[BaseException] | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        try:
            if error is None:
                self._commit()
        finally:
            if self.committed is None and not self._is_recorded():
                self._staging.drop()

    def observed(
        self, df: DataFrame, observation: Observation, *metrics: Column
    ) -> DataFrame:
        """Observe ``metrics`` on a batch in the writer's session, as only that session completes the observation."""
        return bind_to_session(df, self._writer.session).observe(observation, *metrics)

    def stage(self, df: DataFrame) -> StagedTable:
        """Materialize ``df`` in a staging table that is kept until the change ends."""
        staged = self._staging.stage(df)
        self._on_step(Step.STAGED)
        return staged

    def settle(self, batch: Batch) -> ProfiledFrame:
        """Align ``batch`` to the table schema by column name, staging it if needed so it is safe to reread."""
        if self._is_ready(batch):
            return batch
        if isinstance(batch, ProfiledFrame):
            aligned_df = self.table.align(batch.rows)
            # The profile statistics remain valid only if no column was cast.
            return (
                replace(batch, rows=aligned_df)
                if set(aligned_df.dtypes) == set(batch.rows.dtypes)
                else profile_frame(aligned_df)
            )
        staged = self.stage(self.table.align(batch))
        self._batches.add(staged.name)
        return staged

    def prepare(
        self,
        batch: Batch,
        distribution: WriteDistribution = WriteDistribution.BY_PARTITION,
    ) -> StagedFiles:
        """Like ``settle``, but stage ``batch`` as files that can be added to the table without another write."""
        if self._is_ready(batch) and isinstance(batch, StagedFiles):
            return batch
        staged = self._write(
            self.table.align(batch.rows if isinstance(batch, ProfiledFrame) else batch),
            distribution,
        )
        self._batches.add(staged.name)
        self._on_step(Step.STAGED)
        return staged

    def add(self, batch: Batch) -> StagedFiles:
        """Add the rows of ``batch``, which may be read from the table itself, and return the staged files."""
        staged = self.prepare(
            batch.rows if any(batch is added for added in self._added) else batch
        )
        if staged.row_count:
            self._added.append(staged)
        return staged

    def add_columns(self, schema: StructType) -> None:
        """Add the columns of ``schema`` that are missing from the table. Call this before staging any batch."""
        if self._batches:
            raise ValueError("columns must be added before rows")
        self.table = self.table.widened(schema)

    def remove(self, match: Match) -> None:
        """Remove the rows selected by ``match``, across all partitions."""
        if self._removal:
            raise ValueError("a change can remove rows by one match only")
        self._removal = match

    def remove_partitions(self, partitions: Collection[Partition]) -> None:
        """Remove all rows from the given partitions."""
        self._cleared |= set(partitions)

    def remove_all(self) -> None:
        """Remove all rows."""
        self.remove_partitions(self.table.partitions())

    def bookmark(self, path: str, value: str) -> None:
        """Write ``value`` to the file at ``path`` only after all table changes have been applied."""
        self._bookmarks[path] = value

    def _commit(self) -> None:
        entry = self._decide()
        journal.record_entry(self._target, entry)
        self._on_step(Step.RECORDED)
        journal.apply_entry(self._target, entry, self._on_step)
        self.committed = entry

    def _decide(self) -> JournalEntry:
        """Stage the retained rows of rewritten partitions and return a journal entry with each partition's action."""
        existing = self.table.partitions()
        retained = existing - self._cleared
        rewritten, delete_match = (
            self._locate(self._removal) if self._removal and retained else (set(), None)
        )

        staged_batches = list(self._added)
        if rewritten:
            distribution = (
                WriteDistribution.AS_READ
                if delete_match.is_broadcast
                else WriteDistribution.BY_PARTITION
            )
            staged_batches.append(
                self._write(
                    delete_match.others(self.table.read_partitions(rewritten)),
                    distribution,
                )
            )

        written = set().union(*(batch.partitions for batch in staged_batches))
        replaced = (self._cleared & existing) | rewritten
        return JournalEntry(
            run_id=self._staging.run_id,
            staging_database=self._staging.database,
            folders=[batch.folder for batch in staged_batches if batch.row_count],
            overwritten=_sort_partitions(written & replaced),
            appended=_sort_partitions(written - replaced),
            emptied=_sort_partitions(replaced - written),
            locations=list(self.table.unusual_locations(written & existing).items()),
            new_columns=self._target.lacking(self.table.schema).toDDL(),
            bookmarks=self._bookmarks,
        )

    def _write(self, df: DataFrame, distribution: WriteDistribution) -> StagedFiles:
        return self._staging.prepare(df, self.table, distribution, self._writer)

    def _locate(self, delete_match: Match) -> tuple[set[Partition], Match]:
        """Return the partitions containing rows to delete, and the cheapest match that selects those rows.

        Only the join columns are read. Most keys in a large batch tend to be new, so the matching keys
        may be few enough to broadcast, which avoids shuffling full target rows.
        """
        table = self.table
        candidates_df = table.read().filter(~table.is_in(self._cleared))
        if delete_match.is_broadcast:
            return table.partitions_of(delete_match.picked(candidates_df)), delete_match
        if delete_match.keys is not None and (blocks := KeyBlocks(delete_match)).suit(
            candidates_df
        ):
            return self._locate_blocks(blocks, candidates_df)
        matched_keys = self._staging.stage(
            delete_match.tally(candidates_df, table.partition_column)
        )
        return table.partitions_of(matched_keys.rows), match_by_keys(
            matched_keys, (), null_safe=delete_match.columns
        )

    def _locate_blocks(
        self, blocks: KeyBlocks, candidates_df: DataFrame
    ) -> tuple[set[Partition], Match]:
        """Like ``_locate``, for plain keys. Match on each partition's deleted or retained keys, whichever are fewer."""
        table = self.table
        partition_column = self.table.partition_column
        blocks_df = self._staging.stage(
            blocks.census(candidates_df, partition_column)
        ).rows
        has_deleted = F.col("_matched") != 0
        has_retained = F.col("_other") != 0
        deleted_counts, retained_counts = (
            table.rows_per_partition(blocks_df.filter(predicate))
            for predicate in (has_deleted, has_retained)
        )
        is_mostly_deleted = table.is_in(
            [
                name
                for name, count in deleted_counts.items()
                if count > retained_counts.get(name, 0)
            ]
        )
        selected_blocks = profile_frame(
            blocks_df.filter(
                F.when(is_mostly_deleted, has_retained).otherwise(has_deleted)
            ).drop("_other")
        )
        return set(deleted_counts), blocks.match(
            selected_blocks, partition_column, is_mostly_deleted
        )

    def _is_ready(self, batch: Batch) -> bool:
        """Return whether this change has already staged ``batch`` with the table's schema."""
        return isinstance(batch, StagedTable) and batch.name in self._batches

    def _is_recorded(self) -> bool:
        pending = journal.get_pending_entry(self.table)
        return pending is not None and pending.run_id == self._staging.run_id


def _sort_partitions(partitions: Collection[Partition]) -> list[Partition]:
    return sorted(partitions, key=lambda name: name or "")
