"""Tests for the executor resource usage of operator runs."""

import os

import pyarrow as pa

from keepstep.llm.scratch import Scratch


def store_and_collect(spark, df, map_func):
    with Scratch(spark) as scratch:
        return [
            value
            for (value,) in scratch.store(
                df.mapInArrow(map_func, "value bigint")
            ).collect()
        ]


def test_runs_share_python_worker_pool(spark):
    def get_parent_pids(batches):
        return (pa.record_batch({"value": [os.getppid()]}) for _ in batches)

    df = spark.range(1, numPartitions=1)
    assert store_and_collect(spark, df, get_parent_pids) == store_and_collect(
        spark, df, get_parent_pids
    )


def test_arrow_batch_size_is_bounded_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"value": [batch.nbytes]}) for batch in batches)

    texts_df = spark.range(300, numPartitions=1).selectExpr(
        "rpad(string(id), 100000, 'x') AS text"
    )
    assert max(store_and_collect(spark, texts_df, get_batch_sizes)) < 10_000_000
