"""Tests for catalog tables and partitioned directory exports."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from keepstep import Change, Table, modes
from keepstep.bounded import local_frame
from keepstep.sinks.folders import export_folders
from keepstep.sinks.layout import OVERWRITE_MODE_KEY
from tests.support import (
    as_multiset,
    data_files,
    folder_of,
    session_settings,
    create_test_table,
)

DDL = "id int, day string"
EDGE_CASE_PARTITIONS = [
    None,
    "null",
    "NULL",
    " ",
    "a/b",
    "[x]",
    'o\'c "q"',
    "%41",
    "a\\b",
    "${env:HOME}",
    "a=b",
    "{x}",
    ":v",
    "é",
]


@pytest.mark.parametrize("external", [False, True], ids=["managed", "external"])
def test_edge_case_partition_values_are_matched_and_dropped_exactly(
    spark, space, external
):
    rows = list(enumerate(EDGE_CASE_PARTITIONS))
    table = create_test_table(space, rows, DDL, "day", external=external)
    assert table.partitions() == set(EDGE_CASE_PARTITIONS)

    for rows_to_delete in (rows[::2], rows[1::2]):
        assert as_multiset(
            table.read_partitions([day for _, day in rows_to_delete])
        ) == as_multiset(rows_to_delete)
        rows = [row for row in rows if row not in rows_to_delete]
        with Change(table) as change:
            modes.delete_keys(change, local_frame(spark, rows_to_delete, DDL), ["id"])
        table.repair()
        assert table.partitions() == {day for _, day in rows}
        assert as_multiset(table.read()) == as_multiset(rows)


@pytest.mark.parametrize(
    "data_type, old, new",
    [
        ("int", -1, 202403),
        ("boolean", True, False),
        ("double", 1e20, 0.5),
        ("decimal(4,2)", Decimal("-0.10"), Decimal("0.00")),
        ("decimal(38,10)", Decimal(0), Decimal("1.5")),
        ("date", date(2024, 2, 29), date(2024, 3, 1)),
        (
            "timestamp_ntz",
            datetime(2024, 3, 10, 2, 30),
            datetime(2024, 3, 10, 2, 30, 0, 500000),
        ),
    ],
)
def test_upsert_moves_rows_between_typed_partitions(spark, space, data_type, old, new):
    ddl = f"id int, part {data_type}"
    table = create_test_table(
        space, [(1, old), (2, None), (3, new)], ddl, "part", external=True
    )
    with Change(table) as change:
        modes.upsert(change, local_frame(spark, [(1, new), (2, new)], ddl), ["id"])
    table.repair()

    assert as_multiset(table.read()) == as_multiset([(1, new), (2, new), (3, new)])
    assert len(table.partitions()) == 1


def test_rejects_non_canonical_partition_directory_names(spark, space):
    spark.range(1).write.orc(space.path("months/month=01"))
    schema = local_frame(spark, [], "id bigint, month int").schema
    table = space.create("months", schema, "month", location=space.path("months"))
    table.repair()

    with pytest.raises(ValueError, match=r"spell differently: \['01'\]"), Change(
        table
    ) as change:
        modes.upsert(
            change, local_frame(spark, [(0, 1)], "id bigint, month int"), ["id"]
        )
    assert as_multiset(table.read()) == as_multiset([(0, 1)])


def test_read_partitions_prunes_other_partitions(space):
    table = create_test_table(space, [(1, "a"), (2, "b")], DDL, "day")
    for path, _ in data_files(table, "day=b"):
        path.write_bytes(b"deliberately corrupted for this test")

    assert as_multiset(table.read_partitions(["a"])) == as_multiset([(1, "a")])
    assert as_multiset(table.read_partitions(["absent"])) == as_multiset([])


def test_repair_discovers_partitions_added_after_first_read(spark, space):
    table = create_test_table(space, [(1, "a")], DDL, "day", external=True)
    assert table.read().count() == 1
    local_frame(spark, [(2, "b/c"), (3, None)], DDL).write.orc(
        table.location, "append", partitionBy="day"
    )
    files_before = data_files(table)

    table.repair()
    assert as_multiset(table.read()) == as_multiset([(1, "a"), (2, "b/c"), (3, None)])
    assert data_files(table) == files_before


def test_repair_only_refreshes_unpartitioned_table(spark, space):
    table = create_test_table(space, [(1, "a")], DDL)
    assert table.read().count() == 1
    local_frame(spark, [(2, "")], DDL).write.orc(table.location, "append")

    table.repair()
    assert as_multiset(table.read()) == as_multiset([(1, "a"), (2, "")])


def test_append_does_not_commit_orphaned_files_from_killed_write(spark, space):
    table = create_test_table(space, [(1, "a")], DDL)
    orphaned_task_dir = (
        folder_of(table) / "_temporary" / "0" / "task_20240101000000_0001_m_000000"
    )
    local_frame(spark, [(9, "lost")], DDL).write.orc(str(orphaned_task_dir))

    table.append(local_frame(spark, [(2, "b")], DDL))
    assert as_multiset(table.read()) == as_multiset([(1, "a"), (2, "b")])


@pytest.mark.parametrize("mode", ["STATIC", "DYNAMIC"])
def test_writes_ignore_and_preserve_session_overwrite_mode(spark, space, mode):
    table = create_test_table(
        space, [(1, "a"), (2, "b"), (3, "c")], DDL, "day", external=True
    )
    with session_settings(spark, {OVERWRITE_MODE_KEY: mode}):
        with Change(table) as change:
            modes.upsert(change, local_frame(spark, [(1, "a"), (2, "a")], DDL), ["id"])
        export_folders(
            local_frame(spark, [(1, "gone")], DDL), space.path("export"), "day"
        )
        exported_df = export_folders(
            local_frame(spark, [(2, "007"), (3, None)], DDL),
            space.path("export"),
            "day",
        )
        assert spark.conf.get(OVERWRITE_MODE_KEY) == mode

    table.repair()
    assert as_multiset(table.read()) == as_multiset([(1, "a"), (2, "a"), (3, "c")])
    assert as_multiset(exported_df) == as_multiset([(2, "007"), (3, None)])


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError, match="not a valid catalog name"):
        Table(spark, "members; DROP TABLE members")


def test_rejects_multiple_partition_columns(spark, space):
    spark.sql(
        f"CREATE TABLE {space.database}.nested (id int, a int, b int) USING orc PARTITIONED BY (a, b)"
    )
    with pytest.raises(ValueError, match="more than one partition column"):
        Table(spark, f"{space.database}.nested")
