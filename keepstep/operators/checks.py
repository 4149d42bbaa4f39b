"""Pre-load and post-load data quality checks. They report their results and never raise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keepstep.functions.names import quote_identifiers, column, distinct_names
from keepstep.functions.partitions import partition_value
from keepstep.operators.matching import has_key, prefilter_by_keys
from keepstep.operators.measures import materialize_and_profile


def post_load_checks(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str], update_col: str
) -> DataFrame:
    """Return one row reporting whether ``batch_df`` was loaded into ``target_df`` and target keys are unique.

    A batch row and a target row form a pair if their key and ``update_col`` values are equal; nulls never match.
    ``batch_found`` is true if the pair count equals the batch row count, and ``keys_unique`` if the distinct key
    count equals the target row count. Pairs are counted as products of group sizes and never materialized.
    """
    return _compute_checks(target_df, batch_df, keys, update_col, pending=False)


def upsert_checks(
    target_df: DataFrame, batch_df: DataFrame, keys: Sequence[str], update_col: str
) -> DataFrame:
    """Compute the ``post_load_checks`` for a dry-run upsert of ``batch_df`` into ``target_df``.

    Both sides are scanned once and only counted, so there is no join and hot keys are aggregated map-side.
    """
    return _compute_checks(target_df, batch_df, keys, update_col, pending=True)


def _compute_checks(
    target_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    update_col: str,
    *,
    pending: bool,
) -> DataFrame:
    version_cols = distinct_names([*keys, update_col])
    combined_df = batch_df.select(
        *quote_identifiers(version_cols), F.lit(True).alias("_in_batch")
    ).unionByName(
        target_df.select(
            *quote_identifiers(version_cols), F.lit(False).alias("_in_batch")
        )
    )
    version_counts_df = combined_df.groupBy(*quote_identifiers(version_cols)).agg(
        F.count_if("_in_batch").alias("_sent"),
        F.count_if(~F.col("_in_batch")).alias("_stored"),
    )
    # After an upsert, the target holds exactly the batch's rows for each key in the batch.
    batch_count = F.col("_sent")
    target_count = F.col("_sent" if pending else "_stored")
    is_matched = has_key(version_cols) & (target_count > 0)
    metrics = {
        "batch_rows": batch_count,
        "matched_pairs": F.when(is_matched, batch_count * target_count),
        "found_rows": F.when(is_matched, batch_count),
        "total_rows": F.col("_stored"),
    }
    key_counts_df = version_counts_df.groupBy(*quote_identifiers(keys)).agg(
        *(F.sum(expr).alias(name) for name, expr in metrics.items())
    )
    if pending:
        retained_count = F.when(has_key(keys) & (F.col("batch_rows") > 0), 0).otherwise(
            F.col("total_rows")
        )
        key_counts_df = key_counts_df.withColumn(
            "total_rows", retained_count + F.col("batch_rows")
        )
    totals_df = key_counts_df.agg(
        *(_sum_or_zero(name) for name in metrics),
        F.count_if(has_key(keys) & (F.col("total_rows") > 0)).alias("distinct_keys"),
    )
    return totals_df.withColumns(
        {
            "batch_found": F.col("matched_pairs") == F.col("batch_rows"),
            "keys_unique": F.col("total_rows") == F.col("distinct_keys"),
        }
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], partition_col: str, update_col: str
) -> DataFrame:
    """Return one row per duplicate key, with metrics that distinguish exact duplicates from different versions.

    Columns: the key, ``row_count``, ``distinct_rows``, ``partition_count``, ``newest`` (the latest update value)
    and ``newest_rows`` (the number of rows with that value). Duplicate keys are found first, using only the key
    columns. If they are small enough to broadcast, only their rows are compared in full.
    """
    key_cols = quote_identifiers(keys)
    key_counts_df = (
        df.filter(has_key(keys)).groupBy(*key_cols).agg(F.count("*").alias("_rows"))
    )
    candidates_df = prefilter_by_keys(
        df,
        materialize_and_profile(key_counts_df.filter(F.col("_rows") > 1).drop("_rows")),
        keys,
    )
    distinct_rows_df = candidates_df.groupBy(*quote_identifiers(df.columns)).agg(
        F.count("*").alias("_copies")
    )
    version_counts_df = distinct_rows_df.groupBy(
        *key_cols, column(update_col).alias("_update")
    ).agg(F.sum("_copies").alias("_rows"), F.count("*").alias("_variants"))
    key_stats_df = version_counts_df.groupBy(*key_cols).agg(
        F.sum("_rows").alias("row_count"),
        F.sum("_variants").alias("distinct_rows"),
        F.max("_update").alias("newest"),
        F.zeroifnull(F.max_by("_rows", "_update")).alias("newest_rows"),
    )
    # Wrap the value in a struct so that the null partition is counted too.
    partition_counts_df = candidates_df.groupBy(*key_cols).agg(
        F.count_distinct(F.struct(partition_value(df, partition_col))).alias(
            "partition_count"
        )
    )
    metric_cols = (
        "row_count",
        "distinct_rows",
        "partition_count",
        "newest",
        "newest_rows",
    )
    return (
        key_stats_df.filter(F.col("row_count") > 1)
        .join(partition_counts_df, list(keys))
        .select(*key_cols, *metric_cols)
    )


def count_cast_losses(df: DataFrame, schema: StructType) -> DataFrame:
    """Count failed and lossy casts from ``df`` to ``schema`` in a single scan, returning one row per schema field.

    Columns: ``column_name``, ``target_type``, ``filled_rows`` (non-null values), ``refused_rows``
    (values that are malformed or overflow the type) and ``altered_rows`` (values that can be cast
    but do not round-trip, for example because of rounding).
    """
    column_stats = []
    for field in schema:
        value = column(field.name)
        cast_value = value.try_cast(field.dataType)
        round_trip_value = cast_value.try_cast(df.select(value).schema[0].dataType)
        column_stats.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("target_type"),
                F.count(value).alias("filled_rows"),
                (F.count(value) - F.count(cast_value)).alias("refused_rows"),
                F.count_if(
                    cast_value.isNotNull() & ~value.eqNullSafe(round_trip_value)
                ).alias("altered_rows"),
            )
        )
    return df.agg(F.array(*column_stats).alias("_columns")).select(F.inline("_columns"))


def _sum_or_zero(col_name: str) -> Column:
    return F.zeroifnull(F.sum(col_name)).alias(col_name)
