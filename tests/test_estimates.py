"""Tests comparing estimates with exact counts, on edge cases and on inputs that exceed sketch capacity."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from keepstep.jobs import audit_reports, member_batches
from keepstep.operators import estimates
from tests import odd_tables
from tests.support import as_multiset, connect_duckdb


@pytest.fixture(params=["sample_dir", "odd_dir", "empty"])
def data_dir(spark, request, tmp_path):
    return (
        odd_tables.write(tmp_path, {})
        if request.param == "empty"
        else request.getfixturevalue(request.param)
    )


def query_duckdb(data_dir, sql):
    return connect_duckdb(data_dir).execute(sql).fetchall()


def test_partition_key_counts_job(spark, data_dir):
    sql = "SELECT nullif(datestamp, ''), count(*), count(*) - count(audit_id), count(DISTINCT audit_id)"
    expected = {
        day: counts
        for day, *counts in query_duckdb(
            data_dir, f"{sql} FROM audit_target GROUP BY 1"
        )
    }
    actual = {
        day: counts
        for day, *counts in audit_reports.approx_partition_key_counts(
            spark, data_dir
        ).collect()
    }

    assert actual.keys() == expected.keys()
    for day, (n_rows, n_null_keys, n_distinct_keys) in expected.items():
        assert actual[day] == [
            n_rows,
            n_null_keys,
            pytest.approx(n_distinct_keys, rel=0.03),
        ]
        assert actual[day][2] <= n_rows - n_null_keys


def test_batch_overlap_job_is_exact_within_sketch_capacity(spark, data_dir):
    sql = """SELECT batch_no, count(*), count(DISTINCT id),
        count(DISTINCT id) FILTER (id IN (SELECT id FROM vip_target)) FROM vip_batches GROUP BY 1"""
    assert as_multiset(
        member_batches.approx_batch_overlap(spark, data_dir)
    ) == as_multiset(query_duckdb(data_dir, sql))


def test_split_bounds_job(spark, data_dir):
    ids = [
        key
        for (key,) in query_duckdb(
            data_dir, "SELECT audit_id FROM audit_source ORDER BY 1"
        )
    ]
    bounds = sorted(
        audit_reports.approx_extract_split_bounds(spark, data_dir).collect()
    )

    assert [row.bound_no for row in bounds] == (list(range(1, 16)) if ids else [])
    for bound_no, upper_id, cumulative_rows in bounds:
        assert ids[cumulative_rows - 1] == upper_id
        assert abs(cumulative_rows - bound_no * len(ids) / 16) <= 0.002 * len(ids) + 1


def test_hot_keys_job(spark, data_dir):
    exact_counts = Counter(
        name
        for (name,) in query_duckdb(data_dir, "SELECT username FROM audit_source")
        if name is not None
    )
    actual = dict(audit_reports.approx_hot_keys(spark, data_dir).collect())

    assert {
        name
        for name, n_rows in exact_counts.items()
        if n_rows >= 0.01 * exact_counts.total()
    } <= actual.keys()
    for name, n_rows in actual.items():
        assert exact_counts[name] >= 0.005 * exact_counts.total()
        assert abs(n_rows - exact_counts[name]) <= 0.002 * exact_counts.total()


def test_partition_key_counts_with_high_cardinality(spark):
    df = spark.range(600_000, numPartitions=6).selectExpr(
        "id div 2 AS key", "id < 400000 AS early"
    )
    actual = {
        row.early: row.approx_keys
        for row in estimates.estimate_partition_key_counts(
            df, ["key"], "early"
        ).collect()
    }
    assert actual == pytest.approx({True: 200_000, False: 100_000}, rel=0.03)


def test_overlap_of_large_sets_with_different_key_types(spark):
    target_df = spark.range(500_000, numPartitions=5)
    batch_df = spark.range(420_000, 620_000).selectExpr(
        "int(id) AS id", "1 AS delivery"
    )
    row = estimates.estimate_batch_overlap(
        batch_df, target_df, ["id"], "delivery"
    ).first()
    assert tuple(row) == (
        1,
        200_000,
        pytest.approx(200_000, rel=0.03),
        pytest.approx(80_000, rel=0.06),
    )


@pytest.mark.parametrize(
    "position",
    ["id", "399999 - id", "id * 7919 % 400000"],
    ids=["first", "last", "scattered"],
)
def test_finds_hot_keys_among_many_rare_keys(spark, position):
    row_index = F.expr(position)
    key = (
        F.when(row_index < 4000, -1)
        .when(row_index < 5990, -2)
        .when(row_index < 150_000, -3)
        .otherwise(row_index)
    )
    actual = dict(
        estimates.find_hot_keys(
            spark.range(400_000, numPartitions=4).select(key.alias("key")), "key"
        ).collect()
    )
    assert actual == pytest.approx({-1: 4000, -3: 144_010}, abs=800)


def test_split_points_skip_gaps_and_preserve_large_key_precision(spark):
    keys_df = spark.range(200_000, numPartitions=5).selectExpr(
        f"id + if(id < 20000, 0, {2**62}) AS key"
    )
    ranks = [
        point - 2**62 for point in estimates.estimate_split_points(keys_df, "key", 4)
    ]
    assert ranks == pytest.approx([50_000, 100_000, 150_000], abs=400)
