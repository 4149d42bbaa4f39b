"""Tests for SCD Type 2 history tables, with expected results computed in plain Python."""

import random

import pytest

from keepstep import Change, modes
from keepstep.bounded import local_frame
from keepstep.jobs.member_history import create_history_tables, load_into_history
from keepstep.operators.history import with_end_times
from tests.support import (
    as_multiset,
    data_files,
    session_settings,
    count_shuffled_rows,
    create_test_table,
)

BATCH_DDL = "id int, note string, since string, day string"
HISTORY_DDL = "id int, note string, since string, until string, day string"
TIMES = [
    f"2024-03-{day} 0{hour}:{minute}:00"
    for day in ("09", "10")
    for hour in (1, 2, 3)
    for minute in (10, 30)
]


@pytest.mark.parametrize("partition_column, broadcast", [("day", True), (None, False)])
def test_add_versions_handles_out_of_order_and_replayed_batches(
    spark, space, request, partition_column, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcast")
    choice = random.Random(1).choice
    rows = [
        (
            choice([1, 1, 1, 2, 3]),
            choice([None, "a", "A "]),
            since := choice(TIMES),
            since[:10],
        )
        for _ in range(45)
    ]
    table = create_test_table(space, [], HISTORY_DDL, partition_column)
    for batch in (rows[:15], rows[15:30], rows[30:], rows[:15]):
        files_before = data_files(table)
        with Change(table) as change:
            modes.add_versions(
                change, local_frame(spark, batch, BATCH_DDL), ["id"], "since", "until"
            )

    def get_end_time(key, since):
        return min(
            (row[2] for row in rows if row[0] == key and row[2] > since), default=None
        )

    assert as_multiset(table.read()) == as_multiset(
        (key, note, since, get_end_time(key, since), day)
        for key, note, since, day in set(rows)
    )
    assert data_files(table) == files_before


def test_rejects_rows_with_null_id_or_invalid_timestamp(spark, space):
    history, rejects = create_history_tables(space)
    start_times = [
        (1, TIMES[0]),
        (None, TIMES[0]),
        (1, None),
        (1, f"{TIMES[0]} "),
        (1, "2024-02-30 10:00:00"),
    ]
    rows = [
        ("ann", key, None, None, start_time, None) for key, start_time in start_times
    ]
    load_into_history(
        history, rejects, local_frame(spark, rows, rejects.schema.toDDL())
    )

    assert as_multiset(history.read()) == as_multiset([(*rows[0], None, "2024-03")])
    assert as_multiset(rejects.read()) == as_multiset(rows[1:])


@pytest.mark.parametrize("kind", ["string", "timestamp_ntz"])
def test_computes_end_times_for_skewed_and_non_skewed_keys(spark, monkeypatch, kind):
    monkeypatch.setattr("keepstep.operators.history._HOT_VERSIONS", 20)
    timestamps = [
        "1969-12-30 23:00:00",
        "1969-12-31 01:00:00",
        *TIMES,
        f"{TIMES[-1]}.25",
        f"{TIMES[-1]}.5",
    ]
    rows = [(key, since) for key in (1, 1, 2) for since in timestamps]
    versions_df = local_frame(spark, rows, "id int, since string").selectExpr(
        "id", f"cast(since AS {kind})"
    )
    result_df = with_end_times(versions_df, ["id"], "since", "until").selectExpr(
        "id", "string(since)", "string(until)"
    )
    end_by_start = dict(zip(timestamps, timestamps[1:]))
    assert as_multiset(result_df) == as_multiset(
        (key, since, end_by_start.get(since)) for key, since in rows
    )


def test_batch_above_broadcast_threshold_does_not_shuffle_history(spark, space):
    def make_versions(ids_df, since, *until_exprs):
        return ids_df.selectExpr(
            "id", f"'{since}' AS since", *until_exprs, f"'{since[:10]}' AS day"
        )

    ids_df = spark.range(40_000)
    batch_filter = "id % 50 = 7 AND id < 30000"
    null_until_expr = "string(NULL) AS until"
    table = space.store(
        "history", make_versions(ids_df, TIMES[0], null_until_expr), "day"
    )

    def run_load():
        with session_settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}
        ), Change(table) as change:
            modes.add_versions(
                change,
                make_versions(ids_df.filter(batch_filter), TIMES[-1]),
                ["id"],
                "since",
                "until",
            )

    assert count_shuffled_rows(spark, run_load) < 20_000
    initial_versions_df = make_versions(
        ids_df, TIMES[0], f"if({batch_filter}, '{TIMES[-1]}', NULL)"
    )
    assert as_multiset(table.read()) == as_multiset(
        initial_versions_df.union(
            make_versions(ids_df.filter(batch_filter), TIMES[-1], null_until_expr)
        )
    )
