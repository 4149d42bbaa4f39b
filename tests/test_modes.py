"""Tests comparing each write mode with a reference implementation on Python lists."""

import random
from decimal import Decimal
from functools import partial

import pytest

from keepstep import Change, modes
from keepstep.bounded import local_frame
from keepstep.operators.measures import profile_frame
from tests.support import as_multiset, data_files, create_test_table

DDL = "id int, version int, day string"


def random_rows(seed, count, days):
    choice = random.Random(seed).choice
    return [
        (choice([None, *range(12)]), choice([1, 2, 3]), choice(days))
        for _ in range(count)
    ]


def without_ids(table, batch):
    return [
        row
        for row in table
        if row[0] is None or row[0] not in {batch_row[0] for batch_row in batch}
    ]


def drop_batch_partitions(table, batch):
    return [row for row in table if row[2] not in {batch_row[2] for batch_row in batch}]


def upserted(table, batch):
    return without_ids(table, batch) + batch


def overwritten(table, batch):
    return upserted(drop_batch_partitions(table, batch), batch)


def expected_latest(rows):
    return [
        row
        for row in rows
        if row[1] == max(other[1] for other in rows if other[0] == row[0])
    ]


def latest_without_reread(table, batch):
    return expected_latest(
        table
        + [
            row
            for row in batch
            if row[:2] not in {existing_row[:2] for existing_row in table}
        ]
    )


def last_delivery_wins(table, batch):
    unmatched_rows = without_ids(table + batch, batch)
    return unmatched_rows + expected_latest(
        [row for row in table + batch if row not in unmatched_rows]
    )


def overwritten_one_by_one(table, batch):
    for version in (1, 2, 3):
        table = overwritten(table, [row for row in batch if row[1] == version])
    return table


keep_latest = partial(modes.append_keep_latest, group=["id"], order="version")

COMMON_MODES = {
    "append": (modes.append, lambda table, batch: table + batch),
    "replace": (modes.replace, lambda table, batch: batch),
    "upsert": (partial(modes.upsert, keys=["id"]), upserted),
    "delete": (partial(modes.delete_keys, keys=["id"]), without_ids),
    "keep latest": (keep_latest, lambda table, batch: expected_latest(table + batch)),
    "keep latest, skipping": (
        partial(keep_latest, skip_stored=["id"]),
        latest_without_reread,
    ),
    "upsert by delivery": (
        partial(modes.upsert_by_delivery, keys=["id"], delivery="version"),
        last_delivery_wins,
    ),
}
PARTITIONED_MODES = {
    "overwrite": (partial(modes.overwrite_partitions, keys=["id"]), overwritten),
    "overwrite without keys": (
        modes.overwrite_partitions,
        lambda table, batch: drop_batch_partitions(table, batch) + batch,
    ),
    "overwrite by delivery": (
        partial(modes.overwrite_by_delivery, keys=["id"], delivery="version"),
        overwritten_one_by_one,
    ),
}
KEY_MATCHING_MODES = (
    "delete",
    "overwrite",
    "keep latest, skipping",
    "upsert by delivery",
)
CASES = [(name, None) for name in COMMON_MODES] + [
    (name, "day") for name in COMMON_MODES | PARTITIONED_MODES
]


@pytest.mark.parametrize("name, partition_column", CASES)
def test_mode_with_batch_followed_by_empty_batch(spark, space, name, partition_column):
    apply_mode, compute_expected = (COMMON_MODES | PARTITIONED_MODES)[name]
    rows = random_rows(1, 20, [None, *"abcdefgh"])
    table = create_test_table(space, rows, DDL, partition_column)

    for batch in (random_rows(2, 14, [None, "a", "b", "new"]), []):
        with Change(table) as change:
            apply_mode(
                change, local_frame(spark, batch, DDL).select("day", "version", "id")
            )
        rows = compute_expected(rows, batch)
        assert as_multiset(table.read()) == as_multiset(rows)
        assert table.partitions() == (
            {row[2] for row in rows} if partition_column else {None}
        )


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "name, partition_column",
    [("upsert", None), *((name, "day") for name in KEY_MATCHING_MODES)],
)
def test_mode_with_key_set_too_large_to_broadcast(spark, space, name, partition_column):
    apply_mode, compute_expected = (COMMON_MODES | PARTITIONED_MODES)[name]
    rows = random_rows(3, 30, [None, *"abcdefgh"])
    batch = random_rows(4, 10, [None, "a", "new"])
    table = create_test_table(space, rows, DDL, partition_column)
    with Change(table) as change:
        apply_mode(change, local_frame(spark, batch, DDL))
    assert as_multiset(table.read()) == as_multiset(compute_expected(rows, batch))


def test_insert_missing_deduplicates_new_keys_and_preserves_existing_files(
    spark, space
):
    table = create_test_table(space, [(1, 1, "a"), (None, 1, "a")], DDL, "day")
    files_before = data_files(table)
    batch = [(1, 2, "b"), (2, 2, "a"), (2, 2, "a"), (None, 2, "b"), (None, 2, "b")]
    with Change(table) as change:
        modes.insert_missing(change, local_frame(spark, batch, DDL), ["id"])

    assert as_multiset(table.read()) == as_multiset(
        [(1, 1, "a"), (None, 1, "a"), (2, 2, "a"), (None, 2, "b"), (None, 2, "b")]
    )
    assert data_files(table) > files_before


def test_upsert_with_only_null_keys_deletes_no_rows(spark, space):
    table = create_test_table(space, [(None, 1, "a"), (1, 1, "a")], DDL, "day")
    with Change(table) as change:
        modes.upsert(change, local_frame(spark, [(None, 1, "")], DDL), ["id"])
    assert as_multiset(table.read()) == as_multiset(
        [(None, 1, "a"), (1, 1, "a"), (None, 1, None)]
    )


def test_profiled_batch_keys_are_cast_to_target_type_before_matching(spark, space):
    table = create_test_table(space, [(1, 1, "a")], DDL, "day")
    batch_df = local_frame(
        spark, [(Decimal("1.5"), 2, "b")], "id decimal(2,1), version int, day string"
    )
    with Change(table) as change:
        modes.insert_missing(change, profile_frame(batch_df), ["id"])
    assert as_multiset(table.read()) == as_multiset([(1, 1, "a")])


def test_decimal_keys_match_at_full_precision(spark, space):
    ddl = "id decimal(38,10), day string"
    integer_part = "9" * 28
    lower_key, key, upper_key = (
        Decimal(f"{integer_part}.000000000{digit}") for digit in "123"
    )
    table = create_test_table(
        space, [(lower_key, "a"), (key, "b"), (upper_key, "c")], ddl, "day"
    )
    with Change(table) as change:
        modes.upsert(change, local_frame(spark, [(key, "d")], ddl), ["id"])
    assert as_multiset(table.read()) == as_multiset(
        [(lower_key, "a"), (key, "d"), (upper_key, "c")]
    )


@pytest.mark.usefixtures("no_broadcast")
def test_upsert_key_can_include_partition_column(spark, space):
    table = create_test_table(
        space, [(1, 1, "a"), (1, 1, "b"), (1, 1, None)], DDL, "day"
    )
    with Change(table) as change:
        modes.upsert(
            change, local_frame(spark, [(1, 2, "a"), (1, 2, None)], DDL), ["ID", "DAY"]
        )
    assert as_multiset(table.read()) == as_multiset(
        [(1, 2, "a"), (1, 1, "b"), (1, 1, None), (1, 2, None)]
    )


def test_table_without_outdated_rows_is_not_rewritten(spark, space):
    table = create_test_table(space, [(1, 2, "a"), (1, 2, "tie"), (2, 1, "a")], DDL)
    files_before = data_files(table)
    with Change(table) as change:
        modes.compact(change, ["id"], "version")
    assert data_files(table) == files_before

    with Change(table) as change:
        keep_latest(change, local_frame(spark, [(3, 1, "a")], DDL))
    assert data_files(table) > files_before


def test_reload_affects_only_specified_partitions(spark, space):
    table = create_test_table(
        space, [(1, 1, "a"), (2, 1, "b"), (3, 1, "c")], DDL, "day"
    )
    with Change(table) as change:
        modes.reload_partitions(
            change,
            local_frame(spark, [(3, 2, "a"), (4, 2, "c")], DDL),
            ["a", "b", "never"],
        )
    assert as_multiset(table.read()) == as_multiset([(3, 2, "a"), (3, 1, "c")])
