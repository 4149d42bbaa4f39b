"""Repeated runs of an incremental load, each starting from the previous run's watermark."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keepstep.bounded import local_frame
from keepstep.functions.names import column
from keepstep.functions.rules import Rule
from keepstep.operators.matching import anti_join
from keepstep.plans.load import Load
from keepstep.plans.settings import LoadSettings, SettingsError
from keepstep.sources.extract import UPDATE_VALUE, FrameSource


def catch_up(load: Load, span: timedelta) -> DataFrame:
    """Load a backlog in time slices, each covering less than ``span`` from the earliest pending row.

    The watermark advances after every slice, so an interruption loses at most one slice and the next
    call resumes from there. Returns one row per slice: ``slice_no``, its ``earliest`` update value,
    ``reference_after``, ``loaded_rows`` and the resulting ``target_rows``.
    """
    if (
        load.settings.mode.overwrites
        or load.settings.selection_rule is not Rule.TIMESTAMP
    ):
        raise SettingsError(
            "rule", "catching up needs an incremental load with the timestamp rule"
        )
    if span <= timedelta(0):
        raise ValueError(f"the span must be positive, not {span}")
    load.resume()
    report, watermark = [], load.reference()
    while (earliest := _get_earliest_pending_time(load)) is not None:
        result = load.run(
            before=(earliest + min(span, datetime.max - earliest)).isoformat(" ")
        )
        # Stop if the watermark stalls: a database with sub-microsecond precision keeps returning its latest row.
        if result.reference == watermark:
            break
        watermark = result.reference
        counts = result.batch_rows, result.table.read().count()
        report.append(
            (len(report) + 1, earliest, datetime.fromisoformat(watermark), *counts)
        )
    return local_frame(
        load.spark,
        report,
        "slice_no int, earliest timestamp_ntz, reference_after timestamp_ntz, "
        "loaded_rows bigint, target_rows bigint",
    )


def replay_schedule(
    settings: LoadSettings,
    history_df: DataFrame,
    arrival_column: str,
    run_times: Iterable[datetime],
) -> DataFrame:
    """Run a time-based load as of each of ``run_times`` to measure how many rows that schedule misses.

    Each run sees the rows of ``history_df`` whose ``arrival_column`` is at or before the run time. A row
    that arrives after the watermark has passed it is never extracted. Returns one row per run: ``run_at``,
    ``loaded_rows``, ``reference_after``, ``target_rows`` and ``missed_rows``, the number of visible rows
    that are newer than the schedule's initial lower bound and whose key is still missing from the target.
    """
    if (
        settings.mode.overwrites
        or not settings.selection_rule.is_time
        or not settings.primary_key
    ):
        raise SettingsError(
            "rule", "a schedule needs an incremental load with a time rule and a key"
        )
    spark = history_df.sparkSession
    history_load = Load(spark, settings, FrameSource(history_df))
    history_load.resume()
    initial_increment = history_load.increment()
    report = []
    for run_at in sorted(run_times):
        visible_df = history_df.filter(
            column(arrival_column) <= F.lit(run_at.isoformat()).cast("timestamp_ntz")
        )
        load = Load(spark, settings, FrameSource(visible_df))
        result = load.run()
        target_df = result.table.read()
        missed_df = anti_join(
            load.batch(initial_increment), target_df, settings.primary_key
        )
        watermark = datetime.fromisoformat(result.reference)
        report.append(
            (run_at, result.batch_rows, watermark, target_df.count(), missed_df.count())
        )
    return local_frame(
        spark,
        report,
        "run_at timestamp_ntz, loaded_rows bigint, reference_after timestamp_ntz, "
        "target_rows bigint, missed_rows bigint",
    )


def _get_earliest_pending_time(load: Load) -> datetime | None:
    pending_df = load.source.extract(load.settings.select_columns, load.increment())
    return pending_df.agg(F.min(F.col(UPDATE_VALUE).try_cast("timestamp_ntz"))).first()[
        0
    ]
