"""Command-line interface: ``python -m keepstep [ACTION] SETTINGS_FILE...``."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from keepstep.plans import dry_run, upkeep
from keepstep.plans.load import Load
from keepstep.plans.many import run_loads
from keepstep.plans.repeated import catch_up
from keepstep.plans.settings import SettingsError
from keepstep.plans.settings_file import read_settings, read_settings_text
from keepstep.session import build_session
from keepstep.sinks import journal

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run the command and return its exit code: 0 if every load succeeded, otherwise 1."""
    parser = _parser()
    options = vars(parser.parse_args(argv))
    paths = options.pop("paths", [])
    if not paths:
        parser.print_usage()
        return 0

    session = spark or build_session()
    try:
        if not options:
            return _run_loads(session, paths)
        [(action, value)] = options.items()
        for path in paths:
            _print_report(
                _run_action(Load(session, read_settings(session, path)), action, value)
            )
        return 0
    except (FileNotFoundError, SettingsError) as error:
        log.error("%s", error)
        return 1
    finally:
        if spark is None:
            session.stop()


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="keepstep",
        description="Bring warehouse tables in step with their sources. Reports are printed as JSON lines.",
        argument_default=argparse.SUPPRESS,
    )
    parser.add_argument(
        "paths",
        nargs="*",
        metavar="SETTINGS_FILE",
        help="a properties file with one load",
    )
    add_action = (
        parser.add_argument_group("instead of the regular run")
        .add_mutually_exclusive_group()
        .add_argument
    )
    add_action(
        "--preview",
        type=int,
        metavar="ROWS",
        help="print the first pending rows and write nothing",
    )
    add_action(
        "--plan",
        action="store_true",
        help="print what the upsert would do to each partition and write nothing",
    )
    add_action(
        "--compare",
        action="store_true",
        help="print each partition's counts in source and target",
    )
    add_action(
        "--catch-up",
        type=float,
        metavar="DAYS",
        help="load a backlog in slices of so many days",
    )
    add_action(
        "--backfill",
        type=_parse_dates,
        metavar="DAY,...",
        help="reload these yyyy-MM-dd partitions",
    )
    add_action(
        "--repair-drift",
        action="store_true",
        help="replace the partitions that differ from the source",
    )
    add_action(
        "--purge-deleted",
        action="store_true",
        help="remove the keys that the source no longer has",
    )
    add_action(
        "--merge-files",
        action="store_const",
        const=0,
        help="rewrite the partitions that lie in many small files",
    )
    add_action(
        "--merge-files-below",
        dest="merge_files",
        type=int,
        metavar="MB",
        help="the same, for files below a size",
    )
    add_action(
        "--pending",
        action="store_true",
        help="print the change that a stopped run has left unfinished",
    )
    add_action(
        "--finish-pending",
        action="store_true",
        help="finish that change and load nothing new",
    )
    add_action(
        "--rebuild-reference",
        action="store_true",
        help="write the reference file anew from the target",
    )
    return parser


def _parse_dates(text: str) -> list[date]:
    return [date.fromisoformat(day) for day in text.split(",")]


def _run_loads(spark: SparkSession, paths: Sequence[str]) -> int:
    outcomes = run_loads(
        spark, {path: read_settings_text(spark, path) for path in paths}
    )
    for outcome in outcomes:
        print(json.dumps(outcome._asdict()))
    return int(any(outcome.status != "loaded" for outcome in outcomes))


def _run_action(load: Load, action: str, value: object) -> DataFrame | None:
    """Run ``action`` on ``load`` and return its report, if any."""
    settings = load.settings
    match action:
        case "preview":
            return load.preview(value)
        case "plan":
            return dry_run.plan_upsert(load)
        case "compare":
            return dry_run.compare_with_source(load)
        case "catch_up":
            return catch_up(load, timedelta(days=value))
        case "repair_drift":
            return upkeep.repair_drift(
                load.target(), load.wanted(), settings.staging_database
            )
        case "merge_files":
            return upkeep.merge_small_files(
                load.target(), value << 20, settings.staging_database
            )
        case "pending":
            if entry := journal.get_pending_entry(load.target()):
                print(json.dumps(asdict(entry)))
        case "finish_pending":
            load.resume()
        case "backfill":
            upkeep.backfill_days(load, value)
        case "purge_deleted":
            upkeep.purge_deleted(
                load.target(),
                load.source_keys(),
                settings.primary_key,
                settings.staging_database,
            )
        case "rebuild_reference":
            upkeep.restore_watermark(load)
    return None


def _print_report(report_df: DataFrame | None) -> None:
    if report_df is not None:
        for row in report_df.toLocalIterator():
            print(json.dumps(row.asDict(), default=str))
