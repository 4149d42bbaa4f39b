"""SCD Type 2 history: every version of a key, each valid until the next version starts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keepstep.functions.names import quote_identifiers, column
from keepstep.functions.times import format_timestamp_micros

# A key with more versions than this is treated as a hot key.
_HOT_VERSIONS = 10_000


def with_end_times(
    versions_df: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Add ``end_col``: the earliest strictly later ``start_col`` for the same key, or null if there is none.

    ``start_col`` is a timestamp or timestamp string. It and the keys must be non-null. Ties get the same end time.
    To limit skew, a hot key is partitioned by hour, and only the first version of each hour is sent to a single
    task. ``versions_df`` is scanned several times but fully shuffled only once.
    """
    # Take the hour and time of day from the formatted string, as arithmetic would use the session time zone.
    start_str = format_timestamp_micros(column(start_col).cast("timestamp_ntz"))
    epoch_day = F.unix_date(column(start_col).cast("timestamp_ntz").cast("date")).cast(
        "bigint"
    )
    sort_key = epoch_day * 10**12 + F.translate(
        F.substring(start_str, -15, 15), ":.", ""
    ).cast("bigint")
    keyed_df = versions_df.withColumn("_key", F.struct(*quote_identifiers(keys)))
    hot_keys_df = (
        keyed_df.groupBy("_key")
        .agg((F.count("*") > _HOT_VERSIONS).alias("_hot"))
        .filter("_hot")
    )
    bucket = F.struct(
        F.col("_key").alias("key"),
        F.when(F.col("_hot"), F.substring_index(start_str, ":", 1)).alias("hour"),
    )
    bucketed_df = keyed_df.join(F.broadcast(hot_keys_df), "_key", "left").withColumn(
        "_slot", bucket
    )

    bucket_starts_df = (
        bucketed_df.filter("_hot")
        .groupBy("_slot")
        .agg(F.min_by(column(start_col), sort_key).alias("_first"))
    )
    next_bucket_start = F.lead("_first").over(
        Window.partitionBy("_slot.key").orderBy("_slot")
    )
    later_versions_window = (
        Window.partitionBy("_slot")
        .orderBy(F.desc("_at"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    end_time = F.coalesce(
        F.last(column(start_col)).over(later_versions_window), F.col("_following")
    )
    joined_df = bucketed_df.join(
        bucket_starts_df.select("_slot", next_bucket_start.alias("_following")),
        "_slot",
        "left",
    )
    return joined_df.withColumn("_at", sort_key).select(
        *quote_identifiers(versions_df.columns), end_time.alias(end_col)
    )
