"""Tests for table maintenance: backfills, repairs, compaction, snapshots and catch-up runs."""

from datetime import date, timedelta

import pytest

from keepstep import Step
from keepstep.bounded import local_frame
from keepstep.plans import upkeep
from keepstep.plans.repeated import catch_up
from tests.support import (
    STORED_EVENTS_DDL,
    SimulatedFailure,
    as_multiset,
    data_files,
    make_event_load,
    event_settings,
    march,
    fail_at,
    create_test_table,
    with_days,
)

UNCHANGED_ROW = (1, march(1), "same")
STORED = [
    UNCHANGED_ROW,
    (2, march(2), "stale"),
    (3, march(3), "deleted"),
    (None, None, "keyless"),
]
SOURCE = [UNCHANGED_ROW, (2, march(2), "fresh"), (4, march(4, 0), "late")]


@pytest.fixture
def table(space):
    return create_test_table(
        space, with_days(STORED), STORED_EVENTS_DDL, "day", external=True
    )


@pytest.fixture
def first_day_stays(table):
    files_before = data_files(table, "day=2024-03-01")
    yield
    assert data_files(table, "day=2024-03-01") == files_before


@pytest.mark.usefixtures("first_day_stays")
def test_backfill_reloads_full_days_without_advancing_watermark(space, table):
    load = make_event_load(
        space,
        event_settings(space, target_table=table.name),
        [*SOURCE, (5, march(5, 0), "next day")],
    )
    for _ in range(2):
        upkeep.backfill_days(load, [date(2024, 3, day) for day in (2, 3, 4, 30)])
        assert as_multiset(table.read()) == as_multiset(with_days([*SOURCE, STORED[3]]))
    assert load.reference() == "2024-03-01 12:00:00"


@pytest.mark.usefixtures("first_day_stays")
def test_repair_drift_syncs_with_source_and_is_idempotent(spark, table):
    source_df = local_frame(spark, with_days(SOURCE), STORED_EVENTS_DDL)
    report = upkeep.repair_drift(table, source_df)

    assert as_multiset(table.read()) == as_multiset(source_df)
    assert upkeep.repair_drift(table, source_df).isEmpty()
    assert {row.day: row.effect for row in report.collect()} == {
        "2024-03-02": "rewritten",
        "2024-03-03": "emptied",
        "2024-03-04": "created",
        None: "emptied",
    }


@pytest.mark.usefixtures("first_day_stays")
def test_purge_deleted_casts_keys_to_target_types(spark, table):
    upkeep.purge_deleted(
        table, local_frame(spark, [("01",), ("2",), (None,)], "ID string"), ["id"]
    )

    assert as_multiset(table.read().select("id")) == as_multiset([(1,), (2,), (None,)])
    assert table.partitions() == {"2024-03-01", "2024-03-02", None}


@pytest.mark.usefixtures("first_day_stays")
def test_compaction_preserves_rows(spark, table):
    for _ in range(2):
        table.append(local_frame(spark, with_days(STORED[2:]), STORED_EVENTS_DDL))
    rows_before = as_multiset(table.read())

    assert as_multiset(upkeep.merge_small_files(table)) == as_multiset(
        [("2024-03-03", 3, 1), (None, 3, 1)]
    )
    assert upkeep.merge_small_files(table).isEmpty()
    assert as_multiset(table.read()) == rows_before


def test_compaction_merges_megabyte_files_unless_threshold_is_lowered(spark, space):
    df = spark.range(90_000, numPartitions=3).selectExpr(
        "id", "sha2(string(id), 512) AS note"
    )
    table = space.store("scattered", df)
    assert min(size for _, size in table.files().collect()) > 1 << 20

    assert upkeep.merge_small_files(table, small_bytes=1 << 20).isEmpty()
    assert as_multiset(upkeep.merge_small_files(table)) == as_multiset([(None, 3, 1)])
    assert table.read().exceptAll(df).isEmpty() and table.read().count() == 90_000


def test_snapshot_overwrites_previous_snapshot_without_modifying_table(
    spark, space, table
):
    files_before = data_files(table)
    snapshot_name = f"{space.database}.snapshot"
    for key in (1, 2):
        upkeep.snapshot_affected(
            table, local_frame(spark, [(key,)] * 2, "id int"), ["id"], snapshot_name
        )

    assert as_multiset(spark.table(snapshot_name)) == as_multiset(
        [(2, march(2), "stale", "2024-03-02", True)]
    )
    assert data_files(table) == files_before


def test_recover_partitions_distinguishes_new_from_existing(spark, table):
    new_df = local_frame(spark, [(8, None, "", "a/b [c]")] * 2, STORED_EVENTS_DDL)
    new_df.write.orc(table.location, "append", partitionBy="day")

    existing_partitions = [(day, False, 1) for *_, day in with_days(STORED)]
    assert as_multiset(upkeep.recover_partitions(table)) == as_multiset(
        [*existing_partitions, ("a/b [c]", True, 2)]
    )


def test_catch_up_resumes_after_failure(space):
    events = [
        (event_id, march(day), "") for event_id, day in enumerate([2, 3, 3, 4, 20])
    ]
    load = make_event_load(space, event_settings(space), events)
    with pytest.raises(SimulatedFailure):
        load.run(before="2024-03-03 00:00:00", on_step=fail_at(Step.APPLIED))

    report = catch_up(load, timedelta(days=1))
    assert [(row.loaded_rows, row.target_rows) for row in report.collect()] == [
        (2, 3),
        (1, 4),
        (1, 5),
    ]
    assert as_multiset(load.target().read()) == as_multiset(with_days(events))
