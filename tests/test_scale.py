"""Scalability tests for loads: job counts, shuffles, broadcasts, skew handling and predicate pushdown."""

import os
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from keepstep import Change, FrameSource, Mode, Rule, Step, modes
from keepstep.operators.checks import upsert_checks
from keepstep.operators.matching import match_by_keys
from keepstep.operators.measures import MAX_BROADCAST_BYTES, profile_frame
from keepstep.operators.versions import keep_latest
from keepstep.session import new_id, create_tuned_session
from keepstep.sinks.layout import (
    ADVISORY_PARTITION_SIZE_KEY,
    WriteDistribution,
    distribute_for_write,
)
from keepstep.sinks.staging import StagingArea
from keepstep.sources.extract import Increment
from tests.support import (
    as_multiset,
    data_files,
    make_event_load,
    event_settings,
    folder_of,
    march,
    physical_plan,
    session_settings,
)

# Lower the size thresholds so Spark treats a few thousand rows as a large dataset.
SMALL_PARTITIONS_CONF = {
    ADVISORY_PARTITION_SIZE_KEY: "4k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def uniform_rows(spark, num_rows, num_days):
    return spark.range(num_rows).selectExpr("id", f"string(id % {num_days}) AS day")


def skewed_rows(spark):
    """Return a DataFrame in which a third of the rows share the same key, version and day."""
    return spark.range(30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS id",
        "1 AS version",
        "md5(string(id)) AS note",
        "string(id % 3 * (id % 5 + 1)) AS day",
    )


def upsert(table, batch_df):
    with Change(table) as change:
        modes.upsert(change, batch_df, ["id"])
    return change.committed


@pytest.fixture
def writes(monkeypatch):
    """Record the row count of each staging write, plus the write distribution for final output."""
    calls = []
    for method_name in ("stage", "prepare"):

        def spy(
            staging_area, df, *layout_args, original=getattr(StagingArea, method_name)
        ):
            staged = original(staging_area, df, *layout_args)
            calls.append((staged.row_count, *layout_args[1:2]))
            return staged

        monkeypatch.setattr(StagingArea, method_name, spy)
    return calls


def count_jobs(spark, action):
    job_group = new_id()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group))


@pytest.mark.parametrize("external", [False, True], ids=["managed", "external"])
@pytest.mark.parametrize("moved", [100, 200], ids=["rewritten", "emptied"])
def test_job_count_is_independent_of_partition_count(spark, space, external, moved):
    def count_upsert_jobs(num_days):
        location = space.path(f"external/{num_days}") if external else None
        table = space.store(
            f"days_{num_days}",
            uniform_rows(spark, 200, num_days),
            "day",
            location=location,
        )
        job_count = count_jobs(
            spark,
            lambda: upsert(table, spark.range(moved).withColumn("day", F.lit("new"))),
        )
        spark.catalog.recoverPartitions(table.name)
        assert (table.read().count(), len(table.partitions())) == (
            200,
            1 + num_days * (moved < 200),
        )
        return job_count

    assert count_upsert_jobs(2) == count_upsert_jobs(30)


@pytest.mark.parametrize("mode", [Mode.UPSERT, Mode.PARTITION_OVERWRITE, Mode.REPLACE])
def test_load_writes_once_and_commits_staged_files_without_copying(space, writes, mode):
    load = make_event_load(
        space, event_settings(space, mode=mode), [(1, march(2), ""), (2, march(3), "")]
    )
    staged_inodes = set()

    def record_staged_inodes(step):
        if step is Step.RECORDED:
            staged_inodes.update(
                path.stat().st_ino
                for path in folder_of(load.target()).parent.rglob("*.orc")
            )

    table = load.run(on_step=record_staged_inodes).table
    assert writes == [(2, WriteDistribution.BY_PARTITION)]
    committed_files = {
        path for (path,) in table.read().select(F.input_file_name()).collect()
    }
    assert {
        os.stat(unquote(urlparse(path).path)).st_ino for path in committed_files
    } == staged_inodes


def test_large_batch_of_mostly_new_keys_does_not_shuffle_existing_rows(
    spark, space, writes
):
    table = space.store("few", uniform_rows(spark, 100, 2), "day")
    batch_df = uniform_rows(spark, 1_100_000, 2).filter("id >= 90")
    assert not profile_frame(batch_df).fits_broadcast(["id"])

    upsert(table, batch_df)
    assert writes[-1] == (90, WriteDistribution.AS_READ)
    assert "Exchange" not in physical_plan(
        distribute_for_write(table.read(), "day", {}, WriteDistribution.AS_READ)
    )
    assert table.read().agg(F.count("*"), F.count_distinct("id")).first() == (
        1_100_000,
        1_100_000,
    )


def test_respects_lower_broadcast_threshold_from_caller(spark):
    def is_broadcast(threshold):
        session = create_tuned_session(
            spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
        )
        return match_by_keys(profile_frame(session.range(1000)), ["id"]).is_broadcast

    assert is_broadcast("1m") and not is_broadcast("1k")


def test_upsert_checks_aggregate_before_shuffle_and_avoid_joins(spark):
    plan = physical_plan(
        upsert_checks(skewed_rows(spark), skewed_rows(spark), ["id"], "version")
    )
    assert (
        "Join" not in plan
        and plan.count("Range") == 2
        and plan.rindex("Exchange") < plan.rindex("partial_count")
    )


def test_broadcast_decision_uses_uncompressed_key_size(spark):
    profile = profile_frame(
        spark.range(64).select(
            "id", F.repeat(F.lit("x"), MAX_BROADCAST_BYTES // 60).alias("name")
        )
    )
    assert match_by_keys(profile, ["id"]).is_broadcast
    assert not match_by_keys(profile, ["id", "name"]).is_broadcast


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: match_by_keys(profile_frame(df.filter("id % 2 = 1")), ["id"]).others(
            df
        ),
        lambda df: keep_latest(df, ["id"], "version"),
    ],
    ids=["removing keys", "keeping the latest"],
)
def test_skewed_key_is_split_across_tasks(spark, operator):
    result_df = operator(
        skewed_rows(create_tuned_session(spark, SMALL_PARTITIONS_CONF))
    )
    assert sum(row.id == 0 for row in result_df.collect()) == 10_000
    assert "skew=true" in physical_plan(result_df)


def test_key_counts_are_aggregated_before_join(spark):
    counts_df = match_by_keys(spark.range(2), ["id"]).tally(skewed_rows(spark), "day")
    plan = physical_plan(counts_df)

    assert plan.index("Join") < plan.index("Aggregate")
    assert as_multiset(counts_df) == as_multiset([(0, "0", 10_000), (1, "2", 1)])


def test_write_splits_only_skewed_partitions_across_tasks(spark, space):
    with session_settings(spark, {ADVISORY_PARTITION_SIZE_KEY: "200k"}):
        table = space.store("skewed", skewed_rows(spark), "day")
    assert len(data_files(table, "day=0")) > 1 == len(data_files(table, "day=1"))


def test_extract_prunes_columns_and_pushes_down_incremental_filter(spark, space):
    increment = Increment("created", Rule.TIMESTAMP, "2024-03-01 00:00:00")
    plan = physical_plan(
        FrameSource(space.read("audit_source")).extract("audit_id", increment)
    )
    assert "GreaterThan(created,2024-03-01" in plan
    assert "ReadSchema: struct<audit_id:bigint,created:timestamp_ntz>" in plan


def test_batch_key_range_is_pushed_down_to_table_scan(spark, space):
    table = space.store("ranged", uniform_rows(spark, 100, 2), "day")
    plan = physical_plan(
        match_by_keys(profile_frame(spark.range(40, 51)), ["id"]).picked(table.read())
    )
    assert "GreaterThanOrEqual(id,40), LessThanOrEqual(id,50)" in plan
