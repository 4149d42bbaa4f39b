"""An isolated warehouse database and directory for each job run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keepstep.jobs.tables import read_table
from keepstep.plans.load import Load
from keepstep.plans.settings import LoadSettings
from keepstep.session import new_id, get_checkpoint_dir
from keepstep.sinks.layout import choose_distribution
from keepstep.sinks.table import Table, create_database
from keepstep.sources.extract import FrameSource
from keepstep.sources.reference_file import write_reference


class Workspace:
    """A new database and directory on the cluster's shared storage, for the tables and files of one job run.

    It outlives the job, because the DataFrame that the job returns reads from it.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.data_dir = data_dir
        self.database = f"keepstep_{new_id()}"
        self._folder = f"{get_checkpoint_dir(spark)}/{self.database}"
        create_database(spark, self.database, self.path("tables"))

    def path(self, name: str) -> str:
        """Return the path of a file or directory in the workspace."""
        return f"{self._folder}/{name}"

    def read(self, name: str) -> DataFrame:
        """Read an input table from the data directory."""
        return read_table(self.spark, self.data_dir, name)

    def create(
        self,
        name: str,
        schema: StructType,
        partition_column: str | None = None,
        storage_format: str = "orc",
        location: str | None = None,
    ) -> Table:
        """Create an empty catalog table."""
        storage_args = partition_column, storage_format, location
        return Table.create(
            self.spark, f"{self.database}.{name}", schema, *storage_args
        )

    def store(
        self,
        name: str,
        df: DataFrame,
        partition_column: str | None = None,
        storage_format: str = "orc",
        location: str | None = None,
    ) -> Table:
        """Create a catalog table and write ``df`` to it."""
        table = self.create(name, df.schema, partition_column, storage_format, location)
        table.append(df, choose_distribution(df, partition_column))
        return table

    def target(
        self,
        name: str,
        partition_column: str | None = None,
        storage_format: str = "orc",
    ) -> Table:
        """Copy an input table into a catalog table that the job can modify."""
        return self.store(name, self.read(name), partition_column, storage_format)

    def reference_file(self, watermark: str) -> str:
        """Write ``watermark`` to the workspace's reference file and return its path."""
        path = self.path("state/reference.txt")
        write_reference(self.spark, path, watermark)
        return path

    def load(self, settings: LoadSettings) -> Load:
        """Build a load from ``settings`` that reads its source table from the data directory."""
        return Load(self.spark, settings, FrameSource(self.read(settings.source_table)))
