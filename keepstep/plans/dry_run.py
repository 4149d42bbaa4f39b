"""Dry runs: preview a single load in detail, or a whole table of loads, without running them.

``loads`` has one row per load: its ``load_name`` and its settings as string columns.
``watermark_files`` has one row per file: its ``file_path`` and its full contents in ``file_text``.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keepstep.functions.names import distinct_names
from keepstep.functions.rules import Rule
from keepstep.functions.text import first_line, is_null_or_empty
from keepstep.operators.impact import partition_plan
from keepstep.operators.ranges import count_above
from keepstep.operators.reconcile import compare_partition_counts
from keepstep.plans.load import Load
from keepstep.plans.settings import Mode, SettingsError
from keepstep.session import checkpoint_frame
from keepstep.sinks.table import Table

# Bounds are inlined as query literals, so limit how many each scan handles.
BOUNDS_PER_SCAN = 1_000


def plan_upsert(load: Load) -> DataFrame:
    """Summarize, per partition, the rows the next keyed upsert would delete and insert, and the ``effect``."""
    settings = load.settings
    if settings.mode is not Mode.UPSERT or not settings.primary_key:
        raise SettingsError("flag", "only an upsert with a key can be planned")
    table = load.target()
    keys = settings.primary_key
    partition_column = _require_partition_column(table)
    batch = load.named_for(table, load.batch(load.increment()))
    batch_keys = table.align_keys(batch, distinct_names([*keys, partition_column]))
    return partition_plan(
        table.read(), checkpoint_frame(batch_keys), keys, partition_column
    )


def compare_with_source(load: Load) -> DataFrame:
    """Compare source and target row counts and latest update values for each partition."""
    settings = load.settings
    if not settings.primary_key or not settings.update_column:
        raise SettingsError("primary_key", "a comparison needs key and update column")
    table = load.target()
    source_and_target = table.align(load.wanted()), table.read()
    return compare_partition_counts(
        *source_and_target,
        settings.primary_key,
        _require_partition_column(table),
        settings.update_column,
    )


def check_settings(loads: DataFrame, watermark_files: DataFrame) -> DataFrame:
    """Return each ``load_name`` with its ``load_mode`` if valid, or its first validation error in ``fault``."""
    partition_flag = F.lower("partition_flag")
    overwrite_flag = F.lower("overwrite_flag")
    mode = F.coalesce(
        *(
            F.when(
                (partition_flag == m.flags[0]) & (overwrite_flag == m.flags[1]), m.value
            )
            for m in Mode
        )
    )
    selection_rule = F.col("selection_rule")
    error = (
        F.when(is_null_or_empty(F.col("source_table")), "source")
        .when(is_null_or_empty(F.col("target_table")), "target")
        .when(mode.isNull(), "flag")
        .when(
            (partition_flag == "true") & is_null_or_empty(F.col("partition_column")),
            "partition_column",
        )
        .when(overwrite_flag == "true", None)
        .when(is_null_or_empty(F.col("update_column")), "update_column")
        .when(
            selection_rule.isNull()
            | ~selection_rule.isin([rule.value for rule in Rule]),
            "rule",
        )
        .when(F.col("reference_value").isNull(), "reference")
    )
    return _with_reference_value(loads, watermark_files).select(
        "load_name",
        F.when(error.isNull(), mode).alias("load_mode"),
        error.alias("fault"),
    )


def summarize_pending_rows(
    loads: DataFrame,
    watermark_files: DataFrame,
    source: DataFrame,
    update_column: str,
    rules: Sequence[Rule],
) -> DataFrame:
    """Summarize the pending ``source`` rows for each load that uses ``update_column`` and one of ``rules``.

    Output columns: ``load_name``, ``reference_value``, ``well_formed``, ``lower_bound``, ``pending_rows`` and
    ``newest_pending``. Counts are null for loads without a bound. Each source scan handles up to 1,000 bounds.
    """
    if len({rule.value_type for rule in rules}) != 1:
        raise ValueError("the rules must all have bounds of one type")
    watermark = F.col("reference_value")
    selection_rule = F.col("selection_rule")

    def apply_selected_rule(func: Callable[[Rule, Column], Column]) -> Column:
        return F.coalesce(
            *(
                F.when(selection_rule == rule.value, func(rule, watermark))
                for rule in rules
            )
        )

    matching_loads = loads.filter(
        (F.col("update_column") == update_column)
        & selection_rule.isin([rule.value for rule in rules])
    )
    load_bounds = _with_reference_value(matching_loads, watermark_files).select(
        "load_name",
        watermark,
        F.when(
            watermark.isNotNull(), apply_selected_rule(Rule.parse).isNotNull()
        ).alias("well_formed"),
        apply_selected_rule(Rule.lower_bound).alias("lower_bound"),
    )

    distinct_bounds = (
        load_bounds.select("lower_bound").dropna().distinct().orderBy("lower_bound")
    )
    bound_rows = list(
        distinct_bounds.select(F.col("lower_bound").cast("string")).toLocalIterator()
    )
    bounds = [
        F.lit(value).cast(rules[0].value_type) for (value,) in bound_rows or [(None,)]
    ]
    chunks = (
        bounds[start : start + BOUNDS_PER_SCAN]
        for start in range(0, len(bounds), BOUNDS_PER_SCAN)
    )
    counts = reduce(
        DataFrame.union, (count_above(source, update_column, chunk) for chunk in chunks)
    )
    return load_bounds.join(
        counts, F.col("lower_bound") == F.col("bound"), "left"
    ).select(
        *load_bounds.columns,
        F.when(F.col("lower_bound").isNotNull(), F.zeroifnull("row_count")).alias(
            "pending_rows"
        ),
        F.col("greatest").alias("newest_pending"),
    )


def _require_partition_column(table: Table) -> str:
    if not table.partition_column:
        raise SettingsError("partition_column", f"{table.name} isn't partitioned")
    return table.partition_column


def _with_reference_value(loads: DataFrame, watermark_files: DataFrame) -> DataFrame:
    watermarks = watermark_files.select(
        F.col("file_path").alias("reference_file"),
        first_line(F.col("file_text")).alias("reference_value"),
    )
    return loads.join(watermarks, "reference_file", "left")
