"""Tests for upserting batches whose key sets are too large to broadcast."""

import random

import pytest

from keepstep import Change, FrameSource, Load, modes
from keepstep.bounded import local_frame
from keepstep.sinks import layout
from tests.support import (
    as_multiset,
    event_settings,
    session_settings,
    count_shuffled_rows,
    create_test_table,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def make_events(spark, day_offset_expr):
    changed_expr = f"timestampadd(DAY, int({day_offset_expr}), TIMESTAMP_NTZ '2024-03-02 12:00:00') AS changed"
    return spark.range(40_000, numPartitions=4).selectExpr(
        "id", changed_expr, "'old' AS note"
    )


def round_trip_parquet(space, df):
    df.write.parquet(space.path("source"))
    return space.spark.read.parquet(space.path("source"))


def with_day(df):
    return df.selectExpr("*", "string(date(changed)) AS day")


def test_near_full_reload_does_not_shuffle_batch_or_target(spark, space, monkeypatch):
    monkeypatch.setattr(layout, "_SMALLEST_SPLIT", 1)
    existing_df = make_events(spark, "id DIV 10000")
    reload_filter = "id = 5 OR (id >= 10000 AND id % 3000 > 0)"
    table = space.store("events", with_day(existing_df), "day")
    source_df = round_trip_parquet(
        space, existing_df.filter(reload_filter).replace("old", "new")
    )
    load = Load(spark, event_settings(space), FrameSource(source_df))

    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: "4k"}):
        assert count_shuffled_rows(spark, load.run) < 4_000
    assert as_multiset(table.read()) == as_multiset(
        with_day(source_df.union(existing_df.filter(f"NOT ({reload_filter})")))
    )
    assert load.reference().startswith("2024-03-05 12:00:00")


def test_repartitions_when_each_input_file_spans_all_partitions(
    spark, space, monkeypatch
):
    monkeypatch.setattr(layout, "_SMALLEST_SPLIT", 1)
    assert (
        layout.choose_distribution(
            with_day(round_trip_parquet(space, make_events(spark, "id % 20"))), "day"
        )
        is layout.WriteDistribution.BY_PARTITION
    )


@pytest.mark.parametrize(
    "keys, partition",
    [
        (["id"], "day"),
        (["kind", "id"], "day"),
        (["id", "day"], "day"),
        (["name"], "day"),
        (["id"], None),
    ],
)
def test_upsert_replaces_only_rows_matching_batch_keys(
    spark, space, no_broadcast, keys, partition
):
    choice = random.Random(3).choice
    column_names = ["id", "name", "kind", "note", "day"]
    ddl = "id bigint, name string, kind string, note string, day int"

    def make_rows(ids, note):
        day_by_id = {
            key: None if key is None or abs(key) > 500 else key // 300 for key in ids
        }
        return [
            (
                key,
                key and str(key) or None,
                choice([*"aaaaaab", None]),
                note,
                day_by_id[key],
            )
            for key in ids
        ]

    def get_key(row):
        return tuple(row[column_names.index(name)] for name in keys)

    existing_rows = make_rows(
        [*range(-600, 900), *range(0, 600, 7), None, None, -(2**63), 2**63 - 1], "old"
    )
    batch = make_rows(
        [*range(-290, -70), *range(-69, 200), 3, 3, None, -(2**63), -550], "new"
    )
    table = create_test_table(space, existing_rows, ddl, partition)
    with Change(table) as change:
        modes.upsert(change, local_frame(spark, batch, ddl), keys)

    upserted_keys = {key for key in map(get_key, batch) if None not in key}
    assert as_multiset(table.read()) == as_multiset(
        [*batch, *(row for row in existing_rows if get_key(row) not in upserted_keys)]
    )
