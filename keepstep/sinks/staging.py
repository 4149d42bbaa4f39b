"""Staging tables that materialize rows to shared storage so every later step reads the same snapshot.

Caching can't guarantee this. When an executor is lost, its cached blocks are recomputed from a source that
may have changed or from a table that is being overwritten.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation

from keepstep.operators.measures import ProfiledFrame, profile_aggregates
from keepstep.session import new_id, get_checkpoint_dir
from keepstep.sinks.files import HadoopFileSystems, staging_suffix
from keepstep.sinks.layout import WriteDistribution, Writer
from keepstep.sinks.table import Partition, Table, create_database


@dataclass(frozen=True)
class StagedTable(ProfiledFrame):
    """A profiled DataFrame backed by the staging table ``name``."""

    name: str


@dataclass(frozen=True)
class StagedFiles(StagedTable):
    """Data files staged in ``folder``, ready to be moved unchanged into the target's ``partitions``."""

    folder: str
    partitions: set[Partition]


class StagingArea:
    """Manages the staging tables of one run on ``target``. Their names include the run ID to avoid collisions."""

    def __init__(self, target: Table, database: str, run_id: str) -> None:
        self.spark = target.spark
        self.database = database
        self.run_id = run_id
        # Stage on the target's file system, hidden from its readers. Truncating an unpartitioned table deletes
        # everything under its location, so use a sibling directory in that case.
        self._folder = (
            target.location.rstrip("/")
            + ("/" if target.partition_column else "")
            + staging_suffix(run_id)
        )
        self._written = 0

    @classmethod
    def open(cls, target: Table, database: str | None = None) -> StagingArea:
        """Return a staging area for a new run, creating the database under the checkpoint directory if needed."""
        spark = target.spark
        if database is None:
            database = (
                "keepstep_staging_"
                + hashlib.sha256(get_checkpoint_dir(spark).encode()).hexdigest()[:8]
            )
        if not spark.catalog.databaseExists(database):
            create_database(spark, database, f"{get_checkpoint_dir(spark)}/{database}")
        return cls(target, database, new_id())

    def stage(self, df: DataFrame) -> StagedTable:
        """Write ``df`` to a new staging table, collecting profile metrics in the same job."""
        name = self._next_name()
        observation = Observation()
        df.observe(observation, *profile_aggregates(df)).write.saveAsTable(
            name, format="parquet"
        )
        return StagedTable(self.spark.table(name), observation.get, name)

    def prepare(
        self,
        df: DataFrame,
        target: Table,
        distribution: WriteDistribution,
        writer: Writer,
    ) -> StagedFiles:
        """Like ``stage``, but use the format and partition layout of ``target``, to which ``df`` must be aligned."""
        name = self._next_name()
        observation = Observation()
        staging_table = target.empty_copy(name, f"{self._folder}/rows-{self._written}")
        staging_table.arranged(df, distribution, writer=writer).observe(
            observation, *profile_aggregates(df)
        ).write.insertInto(name)
        staging_table.refresh()
        # Spark may short-circuit a plan that turns out to be empty before any metrics are observed.
        metrics = (
            observation.get
            if HadoopFileSystems(self.spark).data_files(staging_table.location)
            else {"rows": 0}
        )
        partitions = staging_table.partitions() if metrics["rows"] else set()
        return StagedFiles(
            staging_table.read(), metrics, name, staging_table.location, partitions
        )

    def drop(self) -> None:
        """Drop this run's staging tables and files."""
        for table in self.spark.sql(
            f"SHOW TABLES IN {self.database} LIKE 'run_{self.run_id}_*'"
        ).collect():
            self.spark.sql(
                f"DROP TABLE IF EXISTS {self.database}.{table.tableName} PURGE"
            )
        HadoopFileSystems(self.spark).remove_staging(self._folder, self.run_id)

    def _next_name(self) -> str:
        self._written += 1
        return f"{self.database}.run_{self.run_id}_{self._written}"
