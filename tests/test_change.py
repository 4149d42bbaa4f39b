"""Tests for the data a ``Change`` modifies and its recovery from a failure at any step."""

from itertools import count
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException

from keepstep import Change, Step, Table, modes
from keepstep.bounded import local_frame
from keepstep.sinks import journal
from keepstep.sinks.files import HadoopFileSystems
from keepstep.sources.reference_file import read_watermark
from tests.support import (
    SimulatedFailure,
    as_multiset,
    data_files,
    folder_of,
    fail_at,
    create_test_table,
    table_names,
)

DDL = "id int, note string, day string"
BEFORE = [
    (1, "old", "shrinks ${env:HOME}"),
    (2, "stays", "shrinks ${env:HOME}"),
    (3, "old", "empties"),
    (None, "keyless", "grows"),
    (5, "stays", "rests"),
]
BATCH = [
    (1, "new", "grows"),
    (3, "new", "appears"),
    (None, "keyless", "grows"),
    (None, "keyless", "appears"),
]
AFTER = [row for row in BEFORE if row[1] != "old"] + BATCH


@pytest.fixture
def table(space):
    return create_test_table(space, BEFORE, DDL, "day", external=True)


def upsert(space, table, on_step=journal.log_step):
    with Change(table, space.database, on_step) as change:
        modes.upsert(change, local_frame(space.spark, BATCH, DDL), ["id"])
        change.bookmark(space.path("bookmark"), "moved")
    return change.committed


def assert_finished(space, table):
    table.repair()
    assert as_multiset(table.read()) == as_multiset(AFTER)
    assert table.partitions() == {day for _, _, day in AFTER}
    assert read_watermark(space.spark, space.path("bookmark")) == "moved"
    assert table_names(space.spark, space.database) == {table.name.partition(".")[2]}
    assert not list(folder_of(table).rglob("*keepstep*"))


def test_rewrites_only_partitions_with_deleted_rows(space, table):
    untouched_files = data_files(table, "day=rests")
    files_before_append = data_files(table, "day=grows")
    entry = upsert(space, table)

    assert_finished(space, table)
    assert (entry.overwritten, entry.appended) == (
        ["shrinks ${env:HOME}"],
        ["appears", "grows"],
    )
    assert entry.emptied == ["empties"]
    assert data_files(table, "day=rests") == untouched_files
    assert data_files(table, "day=grows") > files_before_append


@pytest.mark.parametrize("point", [step for step in Step if step is not Step.STAGED])
def test_resume_completes_journaled_change_after_failure(spark, space, table, point):
    with pytest.raises(SimulatedFailure):
        upsert(space, table, fail_at(point))
    assert read_watermark(spark, space.path("bookmark")) == (
        "moved" if point is Step.BOOKMARKED else None
    )

    assert journal.resume(Table(spark.newSession(), table.name))
    assert_finished(space, table)
    assert journal.resume(table) is None


def test_failure_before_journaling_has_no_side_effects(space, table):
    files = data_files(table)
    tables = table_names(space.spark, space.database)
    with pytest.raises(SimulatedFailure):
        upsert(space, table, fail_at(Step.STAGED))

    assert data_files(table) == files
    assert table_names(space.spark, space.database) == tables


@pytest.mark.parametrize("partition_column", ["day", None])
def test_resume_completes_commit_interrupted_while_moving_files(
    spark, space, monkeypatch, partition_column
):
    table = create_test_table(space, BEFORE, DDL, partition_column, external=True)
    original_move = HadoopFileSystems.move
    calls = count()

    def fail_after_first_move(*args):
        if next(calls):
            raise SimulatedFailure
        original_move(*args)

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(HadoopFileSystems, "move", fail_after_first_move)
        upsert(space, table)

    journal.resume(table)
    assert as_multiset(table.read()) == as_multiset(AFTER)
    assert not list(folder_of(table).parent.rglob("*keepstep*"))


def test_resumed_partial_append_writes_each_identical_row_exactly_once(spark, space):
    table = create_test_table(space, [(None, "same", "a")], DDL)
    with pytest.raises(SimulatedFailure), Change(
        table, on_step=fail_at(Step.CLEARED)
    ) as change:
        modes.append(
            change,
            spark.range(8, numPartitions=4).selectExpr(
                "NULL id", "'same' note", "'a' day"
            ),
        )
    moved_file, *pending_files = Path(
        journal.get_pending_entry(table).folders[0].removeprefix("file:")
    ).glob("*.orc")
    moved_file.rename(folder_of(table) / moved_file.name)

    journal.resume(table)
    assert pending_files and table.read().count() == 9


def test_new_change_resumes_pending_change_first(spark, space, table):
    with pytest.raises(SimulatedFailure):
        upsert(space, table, fail_at(Step.CLEARED))
    with Change(table) as change:
        modes.delete_keys(change, local_frame(spark, [(3,)], "id bigint"), ["id"])

    assert as_multiset(table.read()) == as_multiset(row for row in AFTER if row[0] != 3)


def test_concurrent_writer_cannot_overwrite_pending_journal_entry(spark, space, table):
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"), Change(
        table, space.database
    ) as concurrent_change:
        modes.append(concurrent_change, local_frame(spark, [(9, "late", "rests")], DDL))
        with pytest.raises(SimulatedFailure):
            upsert(space, table, fail_at(Step.RECORDED))

    journal.resume(table)
    assert_finished(space, table)


def test_ignores_staging_tables_from_other_runs(spark, space, table):
    orphaned_table = Change(table, space.database).stage(spark.range(3))
    upsert(space, table)

    assert as_multiset(table.read()) == as_multiset(AFTER)
    assert spark.table(orphaned_table.name).count() == 3


def test_schema_violation_fails_before_modifying_target(spark, space):
    spark.sql(f"CREATE TABLE {space.database}.codes (code varchar(3)) USING orc")
    table = Table(spark, f"{space.database}.codes")
    with Change(table) as change:
        modes.replace(change, local_frame(spark, [("abc",)], "code string"))

    with pytest.raises((PySparkException, Py4JJavaError), match="too long"), Change(
        table
    ) as change:
        modes.replace(change, local_frame(spark, [("abcd",)], "code string"))
    assert as_multiset(table.read()) == as_multiset([("abc",)])
    assert journal.get_pending_entry(table) is None


@pytest.mark.parametrize("external", [False, True], ids=["managed", "external"])
def test_preserves_custom_partition_locations(spark, space, tmp_path, external):
    table = create_test_table(space, [], DDL, "day", external=external)
    for day in ("grows", "shrinks"):
        spark.sql(
            f"ALTER TABLE {table.name} ADD PARTITION (day = '{day}') LOCATION '{tmp_path}/{day}'"
        )
    table.append(
        local_frame(
            spark,
            [(1, "old", "shrinks"), (2, "stays", "shrinks"), (3, "stays", "grows")],
            DDL,
        )
    )
    with Change(table) as change:
        modes.upsert(change, local_frame(spark, [(1, "new", "grows")], DDL), ["id"])

    assert as_multiset(table.read()) == as_multiset(
        [(1, "new", "grows"), (2, "stays", "shrinks"), (3, "stays", "grows")]
    )
    assert not data_files(table)
