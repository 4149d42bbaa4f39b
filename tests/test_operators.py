"""Test matching, versioning, checks and reconciliation against plain Python, using nullable composite keys."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keepstep.bounded import local_frame
from keepstep.operators import checks, matching, ranges, reconcile, versions
from keepstep.operators.measures import profile_frame
from tests.support import as_multiset, session_settings

DDL = "id int, `cur.rency` string, version int, day string"
KEYS = ["id", "cur.rency"]


def random_rows(seed, count=60):
    choice = random.Random(seed).choice
    return [
        (
            choice([None, *range(6)]),
            choice([None, "a", "A", ""]),
            choice([None, 1, 2, 3]),
            choice([None, "x", "y", "z"]),
        )
        for _ in range(count)
    ]


def non_null_keys(rows):
    return {row[:2] for row in rows if None not in row[:2]}


@pytest.fixture(params=[1, 2])
def sides(spark, request):
    """Return random target and batch rows, each as a list and as a DataFrame."""
    target = random_rows(request.param)
    batch = random_rows(request.param + 100, 15)
    return (
        target,
        batch,
        local_frame(spark, target, DDL),
        local_frame(spark, batch, DDL),
    )


def test_composite_key_containing_null_never_matches(sides):
    target, batch, target_df, batch_df = sides
    flagged = [(*row, row[:2] in non_null_keys(batch)) for row in target]

    assert as_multiset(
        matching.flag_matching_keys(target_df, batch_df, KEYS, "hit")
    ) == as_multiset(flagged)
    assert as_multiset(matching.semi_join(target_df, batch_df, KEYS)) == as_multiset(
        r[:4] for r in flagged if r[4]
    )
    assert as_multiset(matching.anti_join(target_df, batch_df, KEYS)) == as_multiset(
        r[:4] for r in flagged if not r[4]
    )


def test_null_safe_columns_match_on_null(sides):
    target, batch, target_df, batch_df = sides
    matched_df = matching.semi_join(target_df, batch_df, [], null_safe=KEYS)
    assert as_multiset(matched_df) == as_multiset(
        row for row in target if row[:2] in {other[:2] for other in batch}
    )


def test_anti_join_requires_join_keys(spark):
    with pytest.raises(ValueError, match="at least one key"):
        matching.anti_join(spark.range(1), spark.range(1), [])


@pytest.mark.parametrize("width", [2, 3], ids=["by key", "by key and version"])
def test_keep_latest_and_stale_row_removal_return_latest_rows(sides, width):
    target, _, df, _ = sides
    group_cols = df.columns[:width]
    versioned = [row for row in target if row[2] is not None]
    expected = as_multiset(
        row
        for row in versioned
        if row[2] == max(r[2] for r in versioned if r[:width] == row[:width])
    )

    assert as_multiset(versions.keep_latest(df, group_cols, "version")) == expected
    stale_groups = profile_frame(
        versions.find_groups_with_stale_rows(df, group_cols, "version")
    )
    assert (
        as_multiset(
            versions.match_stale_rows(stale_groups, group_cols, "version").others(df)
        )
        == expected
    )


def test_post_load_checks_count_matching_row_pairs(sides):
    loaded, batch, loaded_df, batch_df = sides
    loaded_counts = Counter(row[:3] for row in loaded if None not in row[:3])
    match_counts = [loaded_counts[row[:3]] for row in batch]
    expected_counts = (
        len(batch),
        sum(match_counts),
        sum(map(bool, match_counts)),
        len(loaded),
        len(non_null_keys(loaded)),
    )

    report = checks.post_load_checks(loaded_df, batch_df, KEYS, "version")
    assert tuple(report.first()) == (
        *expected_counts,
        sum(match_counts) == len(batch),
        False,
    )


def test_pre_upsert_checks_match_post_load_checks(spark, sides):
    target, batch, target_df, batch_df = sides
    loaded_df = local_frame(
        spark,
        [row for row in target if row[:2] not in non_null_keys(batch)] + batch,
        DDL,
    )
    post_load_report = checks.post_load_checks(loaded_df, batch_df, KEYS, "version")
    assert (
        checks.upsert_checks(target_df, batch_df, KEYS, "version").first()
        == post_load_report.first()
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "a", 1, "x"), (2, "a", 1, "x")]], ids=["empty", "tidy"]
)
def test_post_load_checks_pass_on_clean_load(spark, rows):
    df = local_frame(spark, rows, DDL)
    assert tuple(checks.post_load_checks(df, df, KEYS, "version").first()) == (
        *[len(rows)] * 5,
        True,
        True,
    )


@pytest.mark.parametrize(
    "threshold", ["10m", "-1"], ids=["few changes", "too many to broadcast"]
)
def test_compare_rows_reports_differences_by_key(spark, sides, threshold):
    target, batch, _, _ = sides
    source_by_key = {
        row[:2]: row
        for row in [*batch, *target[:9], (9, "a", 1, "x")]
        if None not in row[:2]
    }
    target = [*target, *[(9, "a", 1, "x")] * 2]
    expected = []
    for key in {row[:2] for row in target} | set(source_by_key):
        target_rows, source_row = [
            row for row in target if row[:2] == key
        ], source_by_key.get(key)
        if not target_rows or not source_row:
            expected.append(
                (*key, "extra" if target_rows else "missing", len(target_rows), None)
            )
        elif changed_cols := [
            name
            for name, i in (("day", 3), ("version", 2))
            if {r[i] for r in target_rows} != {source_row[i]}
        ]:
            expected.append((*key, "changed", len(target_rows), ",".join(changed_cols)))
        elif len(target_rows) > 1:
            expected.append((*key, "repeated", len(target_rows), None))

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        dfs = local_frame(spark, source_by_key.values(), DDL), local_frame(
            spark, target, DDL
        )
        assert as_multiset(reconcile.compare_rows(*dfs, KEYS)) == as_multiset(expected)


def test_cast_losses_distinguish_failed_casts_from_lossy_casts(spark):
    df = local_frame(
        spark,
        [("7", 0.5), ("007", 2.0), ("seven", 1e30), (None, math.nan)],
        "CODE string, rate double",
    )
    losses_df = checks.count_cast_losses(df, StructType.fromDDL("code int, rate int"))
    assert as_multiset(losses_df) == as_multiset(
        [("code", "int", 3, 1, 1), ("rate", "int", 4, 2, 1)]
    )


def test_detects_drift_when_row_counts_match(spark):
    ddl = "a string, b string, day string"
    unchanged = [("a", "b", "same"), (None, None, "same")]
    source = [
        ("x", None, "shifted"),
        ("ab", "c", "recut"),
        ("", "b", "blank"),
        *[("p", "p", "pairs")] * 2,
    ]
    target = [
        (None, "x", "shifted"),
        ("a", "bc", "recut"),
        (None, "b", "blank"),
        *[("q", "q", "pairs")] * 2,
    ]
    source += [("a", "1", "swapped"), ("b", "2", "swapped"), ("a", "b", "")]
    target += [("a", "2", "swapped"), ("b", "1", "swapped"), ("a", "b", None)]

    drifted_df = reconcile.find_drifted_partitions(
        local_frame(spark, source + unchanged, ddl),
        local_frame(spark, unchanged[::-1] + target, ddl),
        "day",
    )
    assert {row.day for row in drifted_df.collect()} == {
        "shifted",
        "recut",
        "blank",
        "pairs",
        "swapped",
    }


def test_range_counts_with_multiple_bounds(spark):
    values = [None, *random.Random(3).choices(range(40), k=200)]
    bounds = [-5, 0, 3, 3, 4, 17, 25, 38, 39, 90]
    df = local_frame(spark, [(value,) for value in values], "value int")
    literals = list(map(F.lit, bounds))

    for count_fn, compare in (
        (ranges.count_above, int.__gt__),
        (ranges.count_up_to, int.__le__),
    ):
        matches_per_bound = [
            [value for value in values[1:] if compare(value, bound)] for bound in bounds
        ]
        expected = [
            (i + 1, bounds[i], len(matches), max(matches))
            for i, matches in enumerate(matches_per_bound)
            if matches
        ]
        assert as_multiset(count_fn(df, "value", literals)) == as_multiset(expected)
