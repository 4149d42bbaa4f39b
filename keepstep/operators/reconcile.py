"""Reconcile a source with its target table in the warehouse.

Rows present on only one side are found with a union and an aggregation. A full outer join supports neither
broadcast nor skew splitting, whereas partial aggregation reduces a hot key before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepstep.functions.names import quote_identifiers, column, distinct_names
from keepstep.functions.partitions import normalize_partition_values
from keepstep.functions.rules import Rule
from keepstep.operators.matching import has_key, prefilter_by_keys, anti_join
from keepstep.operators.measures import profile_frame
from keepstep.session import checkpoint_frame

_IN_SOURCE = "_in_source"


def compare_rows(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare the shared columns of source and target, returning one row per mismatched key.

    ``keys`` must be a true primary key of ``source``; keys may be duplicated or missing in the target.
    ``verdict`` is, in order of precedence, ``missing`` (source only), ``extra`` (target only),
    ``changed`` or ``repeated``. For a changed key, ``changed_columns`` lists the columns in which
    the target rows differ from the source row. Comparisons are null-safe.

    The first pass shuffles only keys and 64-bit row hashes. The second compares full rows only for
    keys with mismatched hashes, unless there are too many such keys to broadcast.
    """
    key_columns = quote_identifiers(keys)
    in_source = F.col(_IN_SOURCE)
    value_columns = sorted(
        name for name in source.columns if name in target.columns and name not in keys
    )
    hashed = _union_source_and_target(
        source, target, [*keys, *value_columns]
    ).withColumn("_hash", _row_hash(value_columns))
    target_count = F.count_if(~in_source)
    status = (
        F.when(target_count == 0, "missing")
        .when(~F.bool_or(in_source), "extra")
        .when(F.min("_hash") < F.max("_hash"), "changed")
        .when(target_count > 1, "repeated")
    )
    status_by_key = hashed.groupBy(*key_columns).agg(
        status.alias("verdict"), target_count.alias("target_rows")
    )
    mismatches = checkpoint_frame(status_by_key.filter(F.col("verdict").isNotNull()))

    changed_keys = profile_frame(
        mismatches.filter(F.col("verdict") == "changed").select(*key_columns)
    )
    changes = _find_changed_rows(
        prefilter_by_keys(source, changed_keys, keys),
        prefilter_by_keys(target, changed_keys, keys),
        keys,
        value_columns,
    )
    return changes.unionByName(
        mismatches.filter(F.col("verdict") != "changed"), allowMissingColumns=True
    )


def compare_partition_counts(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    partition_column: str,
    update_column: str,
) -> DataFrame:
    """Return row counts, distinct target key counts and latest update values for each partition on either side.

    ``in_sync`` is true when these match. This is a cheap initial check that doesn't detect changed values.
    """
    in_source = F.col(_IN_SOURCE)
    update_value = column(update_column)
    target_key = F.when(~in_source & has_key(keys), F.struct(*quote_identifiers(keys)))
    combined = normalize_partition_values(
        _union_source_and_target(
            source, target, [*keys, partition_column, update_column]
        ),
        partition_column,
    )
    counts = combined.groupBy(column(partition_column)).agg(
        F.count_if(in_source).alias("source_rows"),
        F.count_if(~in_source).alias("target_rows"),
        F.count_distinct(target_key).alias("target_keys"),
        F.max(F.when(in_source, update_value)).alias("source_newest"),
        F.max(F.when(~in_source, update_value)).alias("target_newest"),
    )
    in_sync = (
        (F.col("source_rows") == F.col("target_rows"))
        & (F.col("target_rows") == F.col("target_keys"))
        & F.col("source_newest").eqNullSafe(F.col("target_newest"))
    )
    return counts.withColumn("in_sync", in_sync)


def find_drifted_partitions(
    source: DataFrame, target: DataFrame, partition_column: str
) -> DataFrame:
    """Return the partitions where source and target differ in any value or in a row's number of occurrences.

    Output columns: the partition column, ``source_rows`` and ``target_rows``. Each side is reduced to a row count
    and two order-independent checksums (sums of 64-bit row hashes), so individual rows are never shuffled.
    """
    combined = normalize_partition_values(
        _union_source_and_target(source, target, target.columns), partition_column
    )
    in_source = F.col(_IN_SOURCE)
    hashes = [_row_hash(target.columns, seed).cast("decimal(20,0)") for seed in (1, 2)]
    first_diff, second_diff = (
        F.sum(F.when(in_source, row_hash).otherwise(-row_hash)) for row_hash in hashes
    )
    partition_stats = combined.groupBy(column(partition_column)).agg(
        F.count_if(in_source).alias("source_rows"),
        F.count_if(~in_source).alias("target_rows"),
        ((first_diff != 0) | (second_diff != 0)).alias("_differs"),
    )
    return partition_stats.filter(
        F.col("_differs") | (F.col("source_rows") != F.col("target_rows"))
    ).drop("_differs")


def find_missed_rows(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    update_column: str,
    watermark: str,
) -> DataFrame:
    """Return the source rows missing from ``target`` that the timestamp rule will never fetch.

    ``recovered_by`` is the narrowest reload that would recover the row: ``day``, ``month`` or ``full``.
    """

    def is_selected_by(rule: Rule) -> Column:
        return column(update_column) > rule.lower_bound(F.lit(watermark))

    skipped = source.filter(
        column(update_column).isNull() | ~is_selected_by(Rule.TIMESTAMP)
    )
    reload_scope = (
        F.when(is_selected_by(Rule.DAY), "day")
        .when(is_selected_by(Rule.MONTH), "month")
        .otherwise("full")
    )
    return anti_join(skipped, target, keys).withColumn("recovered_by", reload_scope)


def count_rows_at_risk(
    source: DataFrame, update_column: str, commit_column: str, group: Sequence[str] = ()
) -> DataFrame:
    """Count the rows each time-based rule could miss per ``group``, to help choose a rule before data is lost.

    Assumes the worst case: a run just before a row is committed advances the watermark to its commit time.
    Output columns: the group columns, ``row_count``, ``at_risk_timestamp``, ``at_risk_day``, ``at_risk_month`` and
    ``longest_delay_days`` (calendar days). No rule ever fetches a row with a null update value.
    """
    updated_at = column(update_column)
    committed_at = column(commit_column)
    at_risk_counts = (
        F.count_if(
            updated_at.isNull() | (updated_at <= rule.step_back(committed_at))
        ).alias(f"at_risk_{rule}")
        for rule in Rule
        if rule.is_time
    )
    delay_days = F.date_diff(committed_at.cast("date"), updated_at.cast("date"))
    return source.groupBy(*quote_identifiers(group)).agg(
        F.count("*").alias("row_count"),
        *at_risk_counts,
        F.max(delay_days).alias("longest_delay_days"),
    )


def find_deleted_keys(
    source: DataFrame, target: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``target`` keys no longer in ``source``. Keys containing nulls can't be matched and are skipped."""
    grouped = (
        _union_source_and_target(source, target, keys)
        .filter(has_key(keys))
        .groupBy(*quote_identifiers(keys))
    )
    return (
        grouped.agg(F.bool_or(_IN_SOURCE).alias(_IN_SOURCE))
        .filter(~F.col(_IN_SOURCE))
        .drop(_IN_SOURCE)
    )


def _find_changed_rows(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Compare values column by column to produce the ``changed`` rows of ``compare_rows``."""
    source_values = source.select(
        *quote_identifiers(keys),
        F.struct(*quote_identifiers(value_columns)).alias("_original"),
    )
    changed_columns = (
        F.when(F.bool_or(~column(name).eqNullSafe(F.col("_original")[name])), name)
        for name in value_columns
    )
    # Grouping by a struct lets Spark apply skew splitting to the preceding join.
    return (
        target.join(source_values.hint("merge"), list(keys))
        .groupBy(F.struct(*quote_identifiers(keys)).alias("_key"))
        .agg(
            F.count("*").alias("target_rows"),
            F.concat_ws(",", *changed_columns).alias("changed_columns"),
        )
        .filter(F.col("changed_columns") != "")
        .select(
            "_key.*",
            F.lit("changed").alias("verdict"),
            "target_rows",
            "changed_columns",
        )
    )


def _row_hash(names: Sequence[str], seed: int = 1) -> Column:
    # xxhash64 skips nulls, so include a null indicator for each column.
    return F.xxhash64(
        F.lit(seed),
        *(part for name in names for part in (column(name).isNull(), column(name))),
    )


def _union_source_and_target(
    source: DataFrame, target: DataFrame, names: Sequence[str]
) -> DataFrame:
    columns = quote_identifiers(distinct_names(names))
    return source.select(*columns, F.lit(True).alias(_IN_SOURCE)).unionByName(
        target.select(*columns, F.lit(False).alias(_IN_SOURCE))
    )
