"""Per-table write-ahead journal that records a change that is fully staged but may not be fully applied.

ORC and Parquet tables are not transactional, and a change takes several statements. Its files are therefore
staged first, then recorded in the journal, and only then moved into the table, in idempotent steps. If a run
fails at any point, the table is either unchanged or can be rolled forward from the journal entry.
All rows are serialized before the entry is written, so bad data cannot make a recorded change fail.

The entry is stored as a view next to the table, so every writer can find it and at most one can exist.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from enum import StrEnum

from pyspark.sql.types import StructType

from keepstep.sinks.staging import StagingArea
from keepstep.sinks.table import Partition, Table
from keepstep.sources import small_files
from keepstep.sources.reference_file import write_reference

log = logging.getLogger(__name__)


class Step(StrEnum):
    """The steps of committing a change, in execution order."""

    STAGED = "staged"
    RECORDED = "recorded"
    CLEARED = "cleared"
    MOVED = "moved"
    APPLIED = "applied"
    BOOKMARKED = "bookmarked"


StepListener = Callable[[Step], None]


def log_step(step: Step) -> None:
    """Log a completed step at debug level. This is the default step listener."""
    log.debug("change %s", step)


@dataclass(frozen=True)
class JournalEntry:
    """A staged change that a run will apply to a table.

    ``folders`` contain the staged files for the partitions in ``overwritten`` and ``appended``.
    ``locations`` lists those partitions that have a custom location in the catalog. ``new_columns`` is a DDL string.
    """

    run_id: str
    staging_database: str
    folders: list[str]
    overwritten: list[Partition]
    appended: list[Partition]
    emptied: list[Partition]
    locations: list[tuple[Partition, str]]
    new_columns: str
    bookmarks: dict[str, str]


def get_pending_entry(table: Table) -> JournalEntry | None:
    """Return the journal entry of an unfinished run on ``table``, if any."""
    if not table.spark.catalog.tableExists(_journal_view_name(table)):
        return None
    return JournalEntry(
        **json.loads(table.spark.table(_journal_view_name(table)).first().entry)
    )


def record_entry(table: Table, entry: JournalEntry) -> None:
    """Commit ``entry`` to the journal. Fails if another run's entry is pending."""
    # Spark applies variable substitution to ${...} in a view definition, so JSON-escape dollar signs.
    entry_json = json.dumps(asdict(entry)).replace("$", r"\u0024")
    table.spark.sql(
        f"CREATE VIEW {_journal_view_name(table)} (entry) AS VALUES (:entry)",
        {"entry": entry_json},
    )


def resume(table: Table, on_step: StepListener = log_step) -> JournalEntry | None:
    """Complete an interrupted run on ``table`` and return its journal entry, or None if nothing is pending."""
    entry = get_pending_entry(table)
    if entry:
        log.warning("resuming run %s on %s", entry.run_id, table.name)
        apply_entry(table, entry, on_step)
    return entry


def apply_entry(table: Table, entry: JournalEntry, on_step: StepListener) -> None:
    """Apply a recorded entry, advance its bookmarks, then drop the entry and its staging area."""
    spark = table.spark
    locations = dict(entry.locations)
    if entry.new_columns:
        table.add_columns(StructType.fromDDL(entry.new_columns))

    # The marker stops a retry from dropping the partitions again, which would lose any files already moved in.
    marker_path = entry.folders and f"{entry.folders[0]}/_CLEARED"
    if not (marker_path and small_files.exists(spark, marker_path)):
        table.drop_partitions([*entry.overwritten, *entry.emptied])
        if marker_path:
            small_files.write_text(spark, marker_path, "")
    on_step(Step.CLEARED)

    table.take_files(entry.folders, locations)
    on_step(Step.MOVED)

    table.list_partitions([*entry.overwritten, *entry.appended], locations)
    on_step(Step.APPLIED)

    for path, value in entry.bookmarks.items():
        write_reference(spark, path, value)
    on_step(Step.BOOKMARKED)

    spark.sql(f"DROP VIEW IF EXISTS {_journal_view_name(table)}")
    StagingArea(table, entry.staging_database, entry.run_id).drop()


def _journal_view_name(table: Table) -> str:
    return f"{table.name}__pending"
