"""SparkSession helpers for startup, checkpointing and configuration that is isolated from the caller."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Static configs that can only be set at startup. A load runs many short queries, so their generated code is
# worth caching, and capturing each column's call site would take several JVM calls.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Spark measures skew in compressed bytes. Hot-key rows compress well enough to stay below the default thresholds.
_SKEW_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4m",
}

# When enabled (the default), each session gets its own Python workers on every executor.
ARTIFACT_ISOLATION_KEY = "spark.sql.artifact.isolation.enabled"

_JOIN_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
}


def build_session(
    app_name: str = "keepstep", *, enable_hive: bool = True
) -> SparkSession:
    """Start a session for running loads. Master and resources come from ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(map=STARTUP_SETTINGS)
    return create_tuned_session(
        (builder.enableHiveSupport() if enable_hive else builder).getOrCreate()
    )


def new_id() -> str:
    """Generate a unique identifier that is safe to use in table and file names."""
    return uuid.uuid4().hex[:20]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, as set by ``spark.checkpoint.dir``.

    It may only be unset in local mode, which falls back to a temporary directory. In either case,
    ``DataFrame.checkpoint`` can be used after this call.
    """
    context = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if context.getCheckpointDir() is None:
        if not configured_dir and not context.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="keepstep-"))
    return (configured_dir or context.getCheckpointDir()).rstrip("/")


def checkpoint_frame(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that later changes to its inputs don't affect the result."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def clone_session(
    spark: SparkSession,
    overrides: Mapping[str, str],
    defaults: Mapping[str, str] | None = None,
    catalog_of: SparkSession | None = None,
) -> SparkSession:
    """Create a session with the SQL config of ``spark`` plus ``overrides``, using ``defaults`` for unset keys.

    It shares the catalog of ``spark``, or that of the ``catalog_of`` session if given.

    Some behaviour, such as dynamic partition overwrite, can only be configured per session. Changing it on
    a shared session would affect concurrent writes from other threads.
    """
    new_session = (catalog_of or spark).newSession()
    if ARTIFACT_ISOLATION_KEY in overrides:
        # Set this first: it is only read once, by the session's first statement.
        new_session.conf.set(ARTIFACT_ISOLATION_KEY, overrides[ARTIFACT_ISOLATION_KEY])
    inherited_conf, source_conf = (
        dict(session.sql("SET").collect()) for session in (new_session, spark)
    )
    for name, _ in source_conf.items() - inherited_conf.items():
        # A later getOrCreate can leave static configs on a session, where they have no effect and can't be set.
        with suppress(AnalysisException):
            # SET redacts secrets, so look up each value by key.
            new_session.conf.set(name, spark.conf.get(name))
    configured_keys = {name.removeprefix("spark.hadoop.") for name in source_conf}
    missing_defaults = {
        name: value
        for name, value in (defaults or {}).items()
        if name not in configured_keys
    }
    for name, value in {**missing_defaults, **overrides}.items():
        new_session.conf.set(name, value)
    return new_session


def create_tuned_session(
    spark: SparkSession,
    overrides: Mapping[str, str] | None = None,
    defaults: Mapping[str, str] | None = None,
) -> SparkSession:
    """Clone ``spark`` with defaults tuned for loads. They affect query plans, never results."""
    # Cap listing parallelism: Spark would launch a task per partition directory, which takes longer than listing it.
    parallelism = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    discovery_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(parallelism)
    }
    return clone_session(
        spark, overrides or {}, {**_SKEW_SETTINGS, **discovery_conf, **(defaults or {})}
    )


def create_skew_join_session(spark: SparkSession) -> SparkSession:
    """Create a tuned session that splits hot join keys into evenly sized tasks, overriding the caller's AQE config."""
    return create_tuned_session(spark, _JOIN_SETTINGS)


def get_conf_bytes(spark: SparkSession, name: str) -> int:
    """Return a size config such as ``64m`` in bytes, or -1 if it is disabled."""
    value = spark.conf.get(name)
    return (
        -1
        if value.startswith("-")
        else spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(value)
    )


def bind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Return ``df`` bound to ``session``, so that it executes with that session's config."""
    if df.sparkSession is session:
        return df
    view = f"keepstep_{new_id()}"
    df.createGlobalTempView(view)
    try:
        return session.table(
            f"{session.conf.get('spark.sql.globalTempDatabase')}.{view}"
        )
    finally:
        session.catalog.dropGlobalTempView(view)
