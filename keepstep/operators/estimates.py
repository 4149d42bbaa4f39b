"""Estimates for sizing a load before it runs. Each takes one scan and shuffles only fixed-size sketches."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepstep.functions.names import quote_identifiers, column
from keepstep.functions.partitions import normalize_partition_values
from keepstep.operators.matching import has_key
from keepstep.operators.ranges import count_up_to

# Distinct-count sketches with 2^15 entries have a standard error of about 0.6%.
_DISTINCT_PRECISION = 15
# A quantile sketch of this size has a rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4096
_MERGE_BUCKETS = 256


def estimate_partition_key_counts(
    df: DataFrame, keys: Sequence[str], partition_col: str
) -> DataFrame:
    """Return each partition's exact ``row_count`` and ``null_keys``, and estimated distinct keys (``approx_keys``).

    A partition contains duplicates if its estimate is well below its number of rows with non-null keys.
    """
    key_hash = _key_hash(keys)
    buckets_df = (
        normalize_partition_values(df, partition_col)
        .groupBy(column(partition_col), _merge_bucket())
        .agg(
            F.count("*").alias("_rows"),
            F.count(key_hash).alias("_keyed"),
            F.hll_sketch_agg(key_hash, _DISTINCT_PRECISION).alias("_sketch"),
        )
    )
    approx_keys = F.hll_sketch_estimate(F.hll_union_agg("_sketch"))
    return buckets_df.groupBy(column(partition_col)).agg(
        F.sum("_rows").alias("row_count"),
        (F.sum("_rows") - F.sum("_keyed")).alias("null_keys"),
        F.least(approx_keys, F.sum("_keyed")).alias("approx_keys"),
    )


def estimate_batch_overlap(
    df: DataFrame, target_df: DataFrame, keys: Sequence[str], delivery: str
) -> DataFrame:
    """Return exact ``batch_rows``, ``approx_keys`` and estimated key overlap with ``target_df`` per ``delivery``."""
    target_sketch = _build_key_sketches(target_df, keys).select("_sketch").scalar()
    approx_keys = F.least(F.theta_sketch_estimate("_sketch"), F.col("_rows"))
    approx_overlap = F.theta_sketch_estimate(
        F.theta_intersection(F.col("_sketch"), target_sketch)
    )
    return _build_key_sketches(df, keys, delivery).select(
        column(delivery),
        F.col("_rows").alias("batch_rows"),
        approx_keys.alias("approx_keys"),
        F.least(approx_overlap, approx_keys).alias("approx_known_keys"),
    )


def find_hot_keys(df: DataFrame, key: str, share: float = 0.01) -> DataFrame:
    """Return the ``key`` values that make up at least ``share`` of the non-null values, with their ``approx_rows``.

    Regardless of row order, there are no false negatives and no value below half of ``share`` is
    returned, because the count error is less than a fifth of ``share``.
    """
    if not 0 < share <= 1:
        raise ValueError(f"share must be above 0 and at most 1, not {share}")
    top_k = math.ceil(20 / share)
    frequent_items = F.call_function(
        "approx_top_k", column(key), F.lit(top_k), F.lit(2 * top_k)
    )
    buckets_df = (
        df.filter(column(key).isNotNull())
        .groupBy(_merge_bucket())
        .agg(F.count("*").alias("_rows"), frequent_items.alias("_frequent"))
    )
    # The unpartitioned window only processes one row per bucket.
    candidates_df = buckets_df.withColumn(
        "_total", F.expr("sum(_rows) OVER ()")
    ).select("_total", F.inline("_frequent"))
    return (
        candidates_df.groupBy(F.col("item").alias(key), "_total")
        .agg(F.sum("count").alias("approx_rows"))
        .filter(F.col("approx_rows") >= 0.75 * share * F.col("_total"))
        .drop("_total")
    )


def estimate_split_points(df: DataFrame, key: str, n_ranges: int) -> list[int]:
    """Return ``n_ranges - 1`` values that split an integer ``key`` into ranges of nearly equal row count.

    Each is a value from the column and the inclusive upper bound of its range. Empty input returns an empty list.
    """
    if n_ranges < 2:
        return []
    sketch = F.kll_sketch_agg_bigint(
        column(key).try_cast("bigint"), _QUANTILE_SKETCH_SIZE
    )
    buckets_df = df.groupBy(_merge_bucket()).agg(sketch.alias("_sketch"))
    merged_df = buckets_df.agg(
        F.kll_merge_agg_bigint("_sketch", _QUANTILE_SKETCH_SIZE).alias("_sketch")
    )
    ranks = F.lit([i / n_ranges for i in range(1, n_ranges)])
    non_empty_df = merged_df.filter(F.kll_sketch_get_n_bigint("_sketch") > 0)
    quantiles_row = non_empty_df.select(
        F.kll_sketch_get_quantile_bigint("_sketch", ranks)
    ).first()
    return quantiles_row[0] if quantiles_row else []


def compute_split_bounds(df: DataFrame, key: str, n_ranges: int) -> DataFrame:
    """Return estimated split points as ``bound_no`` and ``upper_key``, with the exact cumulative ``rows_up_to``."""
    split_points = [
        F.lit(point).cast("bigint")
        for point in estimate_split_points(df, key, n_ranges) or [None]
    ]
    return count_up_to(df, key, split_points).select(
        "bound_no",
        F.col("bound").alias("upper_key"),
        F.col("row_count").alias("rows_up_to"),
    )


def _merge_bucket() -> Column:
    """Return the bucket ID for two-stage aggregation, so no single task merges a sketch from every scan task."""
    return (F.spark_partition_id() % _MERGE_BUCKETS).alias("_lane")


def _key_hash(keys: Sequence[str]) -> Column:
    return F.when(
        has_key(keys), F.xxhash64(*(column(key).cast("string") for key in keys))
    )


def _build_key_sketches(df: DataFrame, keys: Sequence[str], *group: str) -> DataFrame:
    buckets_df = df.groupBy(*quote_identifiers(group), _merge_bucket()).agg(
        F.count("*").alias("_rows"),
        F.theta_sketch_agg(_key_hash(keys), _DISTINCT_PRECISION).alias("_sketch"),
    )
    return buckets_df.groupBy(*quote_identifiers(group)).agg(
        F.sum("_rows").alias("_rows"),
        F.theta_union_agg("_sketch", _DISTINCT_PRECISION).alias("_sketch"),
    )
