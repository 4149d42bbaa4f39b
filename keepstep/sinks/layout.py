"""Distribution of rows across write tasks."""

from __future__ import annotations

from collections.abc import Mapping
from enum import Enum, auto

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keepstep.functions.names import column
from keepstep.session import get_conf_bytes, bind_to_session, create_tuned_session

OVERWRITE_MODE_KEY = "spark.sql.sources.partitionOverwriteMode"
ADVISORY_PARTITION_SIZE_KEY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

# Both settings favor speed over the advisory partition size.
_AQE_PARALLELISM_KEYS = (
    "spark.sql.adaptive.coalescePartitions.parallelismFirst",
    "spark.sql.adaptive.localShuffleReader.enabled",
)
_SMALLEST_SPLIT = 4 << 20

# File limit for a write without a shuffle: _FILES_PER_PARTITION per partition, plus one per _ROWS_PER_FILE rows.
_FILES_PER_PARTITION = 2
_ROWS_PER_FILE = 10_000

# A task writes its rows without sorting them first if its partition count is within this limit.
# An unshuffled input split spans more partitions than a shuffled task, and is large enough for its sort to spill.
_MAX_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_WRITERS_SHUFFLED = 8
_MAX_WRITERS_UNSHUFFLED = 32

_WRITE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Opening a small file costs more than writing its data, so parallelize even small writes across all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
}

# Session settings and table options both take precedence over these defaults.
_WRITE_DEFAULTS = {
    # Each open ORC file holds several buffers of this size per column.
    "orc.compress.size": "65536",
    # A live source may return different rows when a lost task is retried. A write must not mix the two attempts.
    "spark.sql.shuffle.orderIndependentChecksum.enabled": "true",
    "spark.sql.shuffle.orderIndependentChecksum.enableFullRetryOnMismatch": "true",
}


class WriteDistribution(Enum):
    """Strategy for distributing rows across write tasks."""

    # Rows are already clustered by partition and need no shuffle.
    AS_READ = auto()
    # A small partition goes to one task; a large one is split across enough tasks to keep the cores busy.
    BY_PARTITION = auto()
    # Every task targets the session's full advisory partition size, even if that leaves cores idle.
    FEWEST_FILES = auto()


class Writer:
    """Holds an isolated ``session`` for sequential writes, using the size settings from ``spark``."""

    def __init__(self, spark: SparkSession) -> None:
        self.session = create_tuned_session(spark, _WRITE_SETTINGS, _WRITE_DEFAULTS)
        self._task_bytes = get_conf_bytes(spark, ADVISORY_PARTITION_SIZE_KEY)
        self._open_files = spark.conf.get(_MAX_WRITERS_KEY, None)

    def arrange(
        self,
        rows: DataFrame,
        partition_column: str | None,
        settings: Mapping[str, str],
        distribution: WriteDistribution,
    ) -> DataFrame:
        """Distribute ``rows`` for the next write and bind them to the write session, configured with ``settings``.

        Unlike a plain ``repartition`` on the partition column, this splits a large partition across as many
        tasks as its size requires.
        """
        partition_cols = [column(partition_column)] if partition_column else []
        task_bytes = self._task_bytes
        if distribution is WriteDistribution.BY_PARTITION:
            # At the full advisory size, a skewed partition could leave most cores idle.
            task_bytes = min(task_bytes, max(_SMALLEST_SPLIT, _bytes_per_core(rows)))
        if distribution is WriteDistribution.FEWEST_FILES or (
            distribution is WriteDistribution.BY_PARTITION and partition_cols
        ):
            rows = rows.hint("rebalance", *partition_cols)
        task_settings = {
            ADVISORY_PARTITION_SIZE_KEY: str(task_bytes),
            **dict.fromkeys(
                _AQE_PARALLELISM_KEYS,
                str(distribution is not WriteDistribution.FEWEST_FILES),
            ),
        }
        max_writers = (
            _MAX_WRITERS_UNSHUFFLED
            if distribution is WriteDistribution.AS_READ
            else _MAX_WRITERS_SHUFFLED
        )
        task_settings[_MAX_WRITERS_KEY] = self._open_files or str(max_writers)
        for key, value in {**task_settings, **settings}.items():
            self.session.conf.set(key, value)
        return bind_to_session(rows, self.session)


def distribute_for_write(
    rows: DataFrame,
    partition_column: str | None,
    settings: Mapping[str, str],
    distribution: WriteDistribution = WriteDistribution.BY_PARTITION,
) -> DataFrame:
    """Distribute ``rows`` for a write using a dedicated ``Writer``."""
    return Writer(rows.sparkSession).arrange(
        rows, partition_column, settings, distribution
    )


def choose_distribution(
    rows: DataFrame, partition_column: str | None
) -> WriteDistribution:
    """Return ``AS_READ`` if file-based input yields few or large files without a shuffle, else ``BY_PARTITION``.

    The file count is estimated by scanning only the partition column, and affects nothing but the layout.
    Small inputs and non-file sources, such as databases, are not scanned.
    """
    if (
        not partition_column
        or _estimated_bytes(rows) < _SMALLEST_SPLIT
        or not rows.inputFiles()
    ):
        return WriteDistribution.BY_PARTITION
    task_partitions_df = rows.select(
        F.spark_partition_id().alias("task"),
        F.struct(column(partition_column)).alias("partition"),
    )
    aggregates = F.count("*"), F.count_distinct("partition"), F.sum("count")
    file_count, partition_count, row_count = (
        task_partitions_df.groupBy("task", "partition").count().agg(*aggregates).first()
    )
    max_files = (
        _FILES_PER_PARTITION * partition_count + (row_count or 0) // _ROWS_PER_FILE
    )
    return (
        WriteDistribution.AS_READ
        if file_count <= max_files
        else WriteDistribution.BY_PARTITION
    )


def _estimated_bytes(rows: DataFrame) -> int:
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def _bytes_per_core(rows: DataFrame) -> int:
    return _estimated_bytes(rows) // rows.sparkSession.sparkContext.defaultParallelism
