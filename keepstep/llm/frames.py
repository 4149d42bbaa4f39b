"""DataFrame helpers shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keepstep.bounded import local_frame
from keepstep.llm.scratch import Scratch

# With a few numeric columns, a hash table of this many rows takes tens of megabytes.
MAX_BROADCAST_ROWS = 1_000_000

_HASH_RANGE = 1 << 48


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Add a broadcast hint to the materialized, fixed-width ``keys`` if small. Larger inputs use a shuffle join."""
    broadcast_enabled = not keys.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")
    return (
        F.broadcast(keys)
        if broadcast_enabled and keys.count() <= MAX_BROADCAST_ROWS
        else keys
    )


def aggregate_for_skew_join(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Compute ``aggregates`` by ``key`` for joining back to a DataFrame that may be skewed on that key.

    Spark splits a skewed join only if both sides come directly from a shuffle. Grouping by the plain key
    would let the join reuse the aggregation's shuffle and prevent the split; grouping by a struct avoids this.
    """
    return (
        df.groupBy(F.struct(key).alias(key))
        .agg(*aggregates)
        .withColumn(key, F.col(key)[key])
    )


def deduplicate_by_id(
    df: DataFrame, id_column: str = "doc_id", content_column: str = "text"
) -> DataFrame:
    """Deduplicate ``df`` by id, keeping the row with the greatest ``content_column`` value.

    Rows with a null id are deduplicated by content. If there are no duplicate ids, only the ids are shuffled.
    """
    if (
        df.select(F.col(id_column).alias("id"))
        .groupBy("id")
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        return df
    fallback_key = F.when(F.col(id_column).isNull(), F.sha2(content_column, 256))
    keyed = df.select(
        F.col(id_column).alias("id"),
        fallback_key.alias("unnamed"),
        F.struct("*").alias("row"),
    )
    sort_key = F.struct(F.col("row")[content_column], F.to_json("row"))
    return (
        keyed.groupBy("id", "unnamed")
        .agg(F.max_by("row", sort_key).alias("row"))
        .select("row.*")
    )


def document_key() -> Column:
    """Return a join key that identifies a document even if its id is null or shared with a different text."""
    return F.struct(F.col("doc_id"), F.xxhash64("text").alias("text_hash"))


def deterministic_uniform(*columns: Column | str) -> Column:
    """Return a pseudorandom value in [0, 1) that depends only on ``columns``, so it is stable across retries."""
    return F.pmod(F.xxhash64(*columns), F.lit(_HASH_RANGE)) / _HASH_RANGE


def bounded_sample(df: DataFrame, limit: int, *columns: str) -> DataFrame:
    """Sample at most ``limit`` rows deterministically, based on the hash of ``columns``."""
    total = df.count()
    if total <= limit:
        return df
    # Pre-filter so that each task doesn't send its own ``limit`` rows to the final merge task.
    return (
        df.filter(deterministic_uniform(*columns) < (1.2 * limit + 20) / total)
        .orderBy(deterministic_uniform(*columns))
        .limit(limit)
    )


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label_columns: Sequence[str], limit: int
) -> DataFrame:
    """Sample at most ``limit`` labelled documents, adding a ``labels`` array built from ``label_columns``.

    A label is 0, 1 or null for unknown. If ``labels`` has several rows for a document, the maximum value is used.
    """
    label_array = F.array(
        *(
            F.max((labels[name].cast("double") > 0).cast("double"))
            for name in label_columns
        )
    )
    labelled = (
        labels.groupBy("doc_id")
        .agg(label_array.alias("labels"))
        .filter(F.array_max("labels").isNotNull())
    )
    sample = bounded_sample(
        labelled.join(docs.select("doc_id"), "doc_id", "left_semi"), limit, "doc_id"
    )
    local_sample = local_frame(
        docs.sparkSession, sample.collect(), sample.schema.toNullable().toDDL()
    )
    return deduplicate_by_id(docs.join(F.broadcast(local_sample), "doc_id"))


def running_total(
    scratch: Scratch, df: DataFrame, order: Sequence[Column | str], amount: Column
) -> DataFrame:
    """Add a ``total`` column with the cumulative sum of ``amount`` in ``order``, including the current row.

    Rows are range-partitioned and summed in parallel. Only the per-partition sums are collected to the driver.
    """
    partitioned = scratch.store(
        df.repartitionByRange(*order).withColumn("range", F.spark_partition_id())
    )
    sums = dict(sorted(partitioned.groupBy("range").agg(F.sum(amount)).collect()))
    offsets = local_frame(
        scratch.spark,
        zip(sums, accumulate(sums.values(), initial=0)),
        "range int, before bigint",
    )
    window = (
        Window.partitionBy("range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    total = F.col("before") + F.sum(amount).over(window)
    return partitioned.join(F.broadcast(offsets), "range").select(
        *df.columns, total.alias("total")
    )
