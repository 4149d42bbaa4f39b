"""Run a single configured load from source to target."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from keepstep.bounded import evaluate
from keepstep.functions.names import quote_identifiers, distinct_names
from keepstep.functions.rules import Rule
from keepstep.operators.checks import post_load_checks
from keepstep.operators.measures import ProfiledFrame
from keepstep.operators.shaping import cast_extract, first_rows
from keepstep.operators.versions import keep_latest
from keepstep.plans import modes
from keepstep.plans.settings import LoadSettings, Mode, SettingsError
from keepstep.sinks import journal
from keepstep.sinks.change import Change
from keepstep.sinks.journal import JournalEntry, Step, StepListener
from keepstep.sinks.layout import choose_distribution
from keepstep.sinks.table import Table, create_database
from keepstep.sources.extract import UPDATE_VALUE, FrameSource, Increment, Source
from keepstep.sources.jdbc import JdbcSource
from keepstep.sources.reference_file import read_watermark

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The result of a load run.

    ``reference`` is the watermark after the run, or ``None`` for a full load. ``checks`` is the result of
    ``post_load_checks``, if enabled. ``resumed`` is true if an interrupted run was completed first; its rows
    are not included in ``batch_rows``. ``warning`` describes settings that are valid but may be unintended.
    """

    table: Table
    batch_rows: int
    reference: str | None
    change: JournalEntry
    checks: Row | None
    resumed: bool
    warning: str | None


def open_source(spark: SparkSession, settings: LoadSettings) -> Source:
    """Open the source table over JDBC if a database is configured, otherwise from the Spark catalog."""
    if (database := settings.database) is None:
        return FrameSource(spark.table(settings.source_table))
    try:
        source = JdbcSource(
            spark,
            database,
            settings.source_table,
            settings.split_column,
            settings.connections,
        )
    except FileNotFoundError as error:
        raise SettingsError("jdbc_jar", str(error)) from error
    if settings.split_column or settings.connections == 1:
        return source
    # Incremental reads have an upper bound, so a row whose update value changes can't move between split ranges.
    fallback_columns = () if settings.mode.overwrites else (settings.update_column,)
    return source.split_by_first(settings.primary_key + fallback_columns)


def check_loaded(
    table: Table, batch: DataFrame, keys: Sequence[str], update_column: str
) -> Row:
    """Run ``post_load_checks`` for ``batch`` against ``table``. Failed checks are logged as a warning."""
    report = post_load_checks(table.read(), batch, keys, update_column).first()
    level = (
        logging.INFO if report.batch_found and report.keys_unique else logging.WARNING
    )
    log.log(level, "checks of %s: %s", table.name, report.asDict())
    return report


class Load:
    """Runs or previews the load defined by ``settings``. If given, ``source`` overrides the configured source."""

    def __init__(
        self, spark: SparkSession, settings: LoadSettings, source: Source | None = None
    ) -> None:
        self.spark = spark
        self.settings = settings
        self.source = source or open_source(spark, settings)

    def reference(self) -> str | None:
        """Read the stored watermark. For a full load, return ``None`` without reading the file."""
        if self.settings.mode.overwrites:
            return None
        watermark = read_watermark(self.spark, self.settings.reference_file)
        if watermark is None:
            raise SettingsError("reference", "the reference file is missing or empty")
        return watermark

    def increment(self, before: str | None = None) -> Increment | None:
        """Return the incremental range of pending source rows, or ``None`` for a full load."""
        settings = self.settings
        watermark = self.reference()
        rule = settings.selection_rule
        if watermark is None:
            return None
        watermark_lit = F.lit(watermark)
        lower_bound, is_malformed = evaluate(
            self.spark,
            rule.lower_bound(watermark_lit).cast("string"),
            rule.parse(watermark_lit).isNull(),
        )
        if lower_bound is None or (is_malformed and settings.strict_reference):
            raise SettingsError(
                "reference_value", f"{watermark!r} doesn't suit the {rule} rule"
            )
        if is_malformed:
            log.warning(
                "%r in %s doesn't suit the %s rule and counts as 0",
                watermark,
                settings.reference_file,
                rule,
            )
        return Increment(settings.update_column, rule, lower_bound, before)

    def batch(self, increment: Increment | None) -> DataFrame:
        """Extract and cast the rows in ``increment``, or the entire source if it is ``None``."""
        return self._cast(self.source.extract(self.settings.select_columns, increment))

    def wanted(self) -> DataFrame:
        """Return the expected contents of the target after a full reload."""
        return self.named_for(self.target(), self.batch(None))

    def source_keys(self) -> DataFrame:
        """Return the keys of all source rows, as they would be loaded. Spark prunes the unused columns."""
        if not self.settings.primary_key:
            raise SettingsError("primary_key", "the load has no key")
        return self.wanted().select(*quote_identifiers(self.settings.primary_key))

    def preview(self, limit: int = 10) -> DataFrame:
        """Return the first pending rows by update value and key, as they would be loaded. Nothing is written."""
        batch = self.batch(self.increment())
        if self.spark.catalog.tableExists(self.settings.target_table):
            batch = self.named_for(self.target(), batch)
        sort_columns = [
            name.lower()
            for name in (self.settings.update_column or "", *self.settings.primary_key)
        ]
        return first_rows(
            batch, limit, [name for name in sort_columns if name in batch.columns]
        )

    def resume(self, on_step: StepListener = journal.log_step) -> bool:
        """Complete any interrupted run on the target and return whether there was one. May advance the watermark."""
        table_name = self.settings.target_table
        return (
            self.spark.catalog.tableExists(table_name)
            and journal.resume(Table(self.spark, table_name), on_step) is not None
        )

    def run(
        self, before: str | None = None, on_step: StepListener = journal.log_step
    ) -> LoadResult:
        """Load the pending rows, up to the exclusive bound ``before`` if given, then advance the watermark.

        The source is extracted exactly once. The deleted keys, inserted rows and new watermark
        all come from that extract, regardless of concurrent changes to the source.
        """
        settings = self.settings
        resumed = self.resume(on_step)
        increment, observation = self.increment(before), Observation()
        extract = self.source.extract(settings.select_columns, increment)
        unobserved_batch = self._cast(extract)
        table, checks = self.open_target(unobserved_batch), None

        def check_while_staged(step: Step) -> None:
            nonlocal checks
            if step is Step.BOOKMARKED and settings.check_after_load:
                checks = check_loaded(
                    table, versions.rows, settings.primary_key, settings.update_column
                )
            on_step(step)

        with Change(table, settings.staging_database, check_while_staged) as change:
            if increment:
                extract = change.observed(
                    extract, observation, *self._progress_figures(increment.rule)
                )
            batch = self._cast(extract)
            if settings.add_new_columns:
                change.add_columns(batch.schema)
            extracted, prepared = self._stage(
                change,
                self.named_for(table, batch),
                self.named_for(table, unobserved_batch),
            )
            if settings.check_after_load:
                version_columns = distinct_names(
                    [*settings.primary_key, settings.update_column]
                )
                versions = change.stage(
                    prepared.rows.select(*quote_identifiers(version_columns))
                )
            metrics = observation.get if increment and extracted.row_count else {}
            self._apply(
                change,
                prepared,
                metrics.get("some_recur", False),
                metrics.get("all_recur", False),
            )
            if metrics.get("newest") is not None:
                change.bookmark(settings.reference_file, metrics["newest"])
        result_fields = (
            extracted.row_count,
            self.reference(),
            change.committed,
            checks,
            resumed,
        )
        return LoadResult(table, *result_fields, self._layout_warning(table))

    def target(self) -> Table:
        """Return the target table, raising ``SettingsError`` if it doesn't exist."""
        if not self.spark.catalog.tableExists(self.settings.target_table):
            raise SettingsError("target", f"{self.settings.target_table} doesn't exist")
        return Table(self.spark, self.settings.target_table)

    def open_target(self, batch: DataFrame) -> Table:
        """Get the target table, or create it with the schema of ``batch``, and register its partition directories."""
        settings = self.settings
        partition_column = (
            settings.partition_column.lower() if settings.mode.is_partitioned else None
        )
        if self.spark.catalog.tableExists(settings.target_table):
            table = Table(self.spark, settings.target_table)
            self._check_columns(table.schema.names)
            if (
                partition_column
                and partition_column != (table.partition_column or "").lower()
            ):
                raise SettingsError(
                    "partition_column",
                    f"the target isn't partitioned by {partition_column}",
                )
            if warning := self._layout_warning(table):
                log.warning("%s: %s", table.name, warning)
        else:
            self._check_columns(batch.columns)
            if database := settings.target_table.rpartition(".")[0]:
                create_database(self.spark, database, settings.target_database_location)
            layout = partition_column, settings.storage_format, settings.target_location
            table = Table.create(
                self.spark, settings.target_table, batch.schema, *layout
            )
        table.repair()
        return table

    def named_for(self, table: Table, batch: DataFrame) -> DataFrame:
        """Rename the columns of ``batch`` to those of ``table`` if ``match_by_position`` is enabled."""
        if not self.settings.match_by_position:
            return batch
        if len(batch.columns) != len(table.schema):
            raise SettingsError(
                "cast_query",
                f"it gives {len(batch.columns)} columns for {len(table.schema)}",
            )
        return batch.toDF(*table.schema.names)

    def _progress_figures(self, rule: Rule) -> list[Column]:
        """Build extract metrics: the next watermark (``newest``) and whether some or all rows may be replays."""
        update_value = F.col(UPDATE_VALUE)
        may_be_replayed = rule.may_recur(update_value, F.lit(self.reference()))
        next_watermark = rule.next_reference(update_value).alias("newest")
        return [
            next_watermark,
            F.bool_or(may_be_replayed).alias("some_recur"),
            F.bool_and(may_be_replayed).alias("all_recur"),
        ]

    def _layout_warning(self, table: Table) -> str | None:
        if table.partition_column and not self.settings.mode.is_partitioned:
            return f"the partition flag is off, so all partitions by {table.partition_column} are loaded as one table"
        return None

    def _stage(
        self, change: Change, batch: DataFrame, unobserved_batch: DataFrame
    ) -> tuple[ProfiledFrame, ProfiledFrame]:
        """Stage and return the extracted rows and the rows to apply. An unfiltered batch is written in its final form.

        The layout is chosen from ``unobserved_batch``, the same rows, so the observed metrics come from the write.
        """
        settings, table = self.settings, change.table
        needs_filtering = settings.mode is Mode.KEEP_LATEST
        if not needs_filtering and not settings.deduplicate_batch:
            return (
                change.prepare(
                    batch,
                    choose_distribution(
                        table.align(unobserved_batch), table.partition_column
                    ),
                ),
            ) * 2
        extracted = change.settle(batch)
        if not settings.deduplicate_batch:
            return extracted, extracted
        stage = change.settle if needs_filtering else change.prepare
        return extracted, stage(
            keep_latest(extracted.rows, settings.primary_key, settings.update_column)
        )

    def _cast(self, extract: DataFrame) -> DataFrame:
        return cast_extract(extract.drop(UPDATE_VALUE), self.settings.cast_query)

    def _check_columns(self, target_columns: list[str]) -> None:
        """Raise ``SettingsError`` if the settings require columns that are missing from the target."""
        settings = self.settings
        uses_versions = settings.deduplicate_batch or settings.check_after_load
        required = {
            "primary_key": (
                settings.primary_key
                if uses_versions or settings.mode is not Mode.REPLACE
                else ()
            )
        }
        if settings.mode.is_partitioned:
            required["partition_column"] = (settings.partition_column,)
        if settings.mode is Mode.KEEP_LATEST:
            required["keep_latest_by"] = settings.version_group
        if settings.mode is Mode.KEEP_LATEST or uses_versions:
            required["update_column"] = (settings.update_column,)
        existing = {name.lower() for name in target_columns}
        for setting, columns in required.items():
            if missing := [name for name in columns if name.lower() not in existing]:
                raise SettingsError(
                    setting, f"the target has no column {', '.join(missing)}"
                )

    def _apply(
        self,
        change: Change,
        batch: ProfiledFrame,
        may_replay_any: bool,
        may_replay_all: bool,
    ) -> None:
        settings = self.settings
        keys = self.settings.primary_key
        match settings.mode:
            case Mode.UPSERT if may_replay_any:
                modes.replay_upsert(change, batch, keys, all_read_before=may_replay_all)
            case Mode.UPSERT:
                modes.upsert(change, batch, keys)
            case Mode.PARTITION_OVERWRITE:
                modes.overwrite_partitions(change, batch, keys)
            case Mode.REPLACE:
                modes.replace(change, batch)
            case Mode.KEEP_LATEST:
                group = settings.version_group
                dedup_keys = (
                    (keys or group)
                    if may_replay_any or settings.selection_rule.overlaps
                    else ()
                )
                modes.append_keep_latest(
                    change, batch, group, settings.update_column, skip_stored=dedup_keys
                )
