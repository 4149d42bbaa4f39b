"""Intermediate tables in the shared checkpoint directory. They truncate lineage and survive executor loss."""

from __future__ import annotations

from types import TracebackType

from pyspark.sql import DataFrame, SparkSession

from keepstep.session import (
    ARTIFACT_ISOLATION_KEY,
    bind_to_session,
    new_id,
    get_checkpoint_dir,
    create_tuned_session,
)

_REQUIRED_SPARK_CONF = {
    # Upstream shuffle files are no longer needed once a table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Share Python workers across runs. Otherwise each run leaves idle workers holding executor memory.
    ARTIFACT_ISOLATION_KEY: "false",
}

# By default, an Arrow batch of texts takes up to 64 MB in both the executor and its Python worker.
_DEFAULT_SPARK_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "8m"}


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/keepstep_{purpose}_{new_id()}"


class Scratch:
    """Context manager that stores the intermediate tables of one operator run and deletes them on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self._writer = create_tuned_session(
            spark, _REQUIRED_SPARK_CONF, _DEFAULT_SPARK_CONF
        )
        self._folder = new_scratch_path(spark, "scratch")

    def __enter__(self) -> Scratch:
        return self

    def __exit__(
        self,
        kind: type[BaseException] | None,
        exc_value: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        scratch_dir = self.spark._jvm.org.apache.hadoop.fs.Path(self._folder)
        scratch_dir.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(
            scratch_dir, True
        )

    def store(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a temporary table that is readable until the context exits."""
        return self._write(df, f"{self._folder}/{new_id()}")

    def result(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` in a separate directory that is retained after the context exits."""
        return self._write(df, new_scratch_path(self.spark, "result"))

    def _write(self, df: DataFrame, path: str) -> DataFrame:
        bind_to_session(df, self._writer).write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
