import os

import pytest
from pyspark.sql import SparkSession

from keepstep.jobs.workspace import Workspace
from keepstep.session import STARTUP_SETTINGS
from tests import odd_tables
from tests.support import FAST_JVM_OPTIONS, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("spark")
    session = (
        # Allow one retry per task to mimic a cluster.
        SparkSession.builder.master("local[*,2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config(map=STARTUP_SETTINGS)
        .config("spark.ui.showConsoleProgress", "false")
        # Shuffle row counts come from stage metrics, and Spark retains only 1,000 stages by default.
        .config("spark.ui.retainedStages", "1000000")
        .config("spark.sql.sources.parallelPartitionDiscovery.parallelism", "8")
        .config("spark.driver.memory", "4g")
        .config(
            "spark.driver.extraJavaOptions",
            f"-Dderby.system.home={base_dir} {FAST_JVM_OPTIONS}",
        )
        .config("spark.sql.warehouse.dir", str(base_dir / "warehouse"))
        # This time zone has a DST gap in March 2024, in which TIMESTAMP_NTZ values must not shift.
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build(seed=7))


@pytest.fixture
def space(spark, odd_dir):
    return Workspace(spark, odd_dir)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so small test data exercises the code path for large inputs."""
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield
