"""Helpers shared by the tests."""

from collections import Counter
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime
from pathlib import Path

import duckdb

from keepstep import FrameSource, Load, LoadSettings, Mode, Rule
from keepstep.bounded import local_frame
from keepstep.jobs.tables import SCHEMAS, table_path
from keepstep.session import new_id

# On small test datasets, the optimizing JIT compiler and concurrent GC cost more time than they save.
FAST_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


class SimulatedFailure(Exception):
    """Raised to simulate a failure partway through a run."""


def fail_at(failure_step):
    """Return a step listener that raises ``SimulatedFailure`` at ``failure_step``."""

    def listener(step):
        if step is failure_step:
            raise SimulatedFailure(failure_step)

    return listener


def as_multiset(rows):
    """Convert rows or a DataFrame to a multiset, ignoring order but preserving duplicates."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def create_test_table(
    workspace, rows, ddl, partition_column=None, *, external=False, storage_format="orc"
):
    """Create a uniquely named workspace table containing ``rows``."""
    name = f"t_{new_id()}"
    location = workspace.path(f"external/{name}") if external else None
    return workspace.store(
        name,
        local_frame(workspace.spark, rows, ddl),
        partition_column,
        storage_format,
        location,
    )


def folder_of(table):
    return Path(table.location.removeprefix("file:"))


def data_files(table, partition_dir=""):
    """Return the table's data files with their modification times."""
    files = (folder_of(table) / partition_dir).rglob("*")
    return {
        (path, path.stat().st_mtime_ns)
        for path in files
        if path.suffix in (".orc", ".parquet")
    }


def table_names(spark, database):
    return {row.tableName for row in spark.sql(f"SHOW TABLES IN {database}").collect()}


@contextmanager
def session_settings(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(spark, action):
    """Run ``action`` and return the total number of shuffle records written by its Spark jobs."""
    job_group = new_id()
    context = spark._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    context.listenerBus().waitUntilEmpty()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        context.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
    )


def connect_duckdb(data_dir):
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
        )
    return connection


def assert_equals_sql(df, sql, data_dir):
    """Assert that ``df`` matches the DuckDB result of ``sql`` in schema and rows, including duplicates."""
    connection = connect_duckdb(data_dir)
    connection.register("actual", df.toArrow())
    connection.execute(f"CREATE TABLE expected AS {sql}")

    def fetch(query):
        return connection.execute(query).fetchall()

    assert [column[:2] for column in fetch("DESCRIBE actual")] == [
        column[:2] for column in fetch("DESCRIBE expected")
    ]
    assert fetch("FROM actual EXCEPT ALL FROM expected") == []
    assert fetch("FROM expected EXCEPT ALL FROM actual") == []


EVENTS_DDL = "id int, changed timestamp_ntz, note string"
STORED_EVENTS_DDL = f"{EVENTS_DDL}, day string"


def march(day, hour=12):
    return datetime(2024, 3, day, hour)


def with_days(events):
    """Append the day partition value to ``EVENTS_DDL`` rows, matching the output of the ``event_settings`` load."""
    return [(*row, row[1] and row[1].date().isoformat()) for row in events]


def event_settings(workspace, watermark="2024-03-01 12:00:00", **overrides):
    """Return settings for an incremental upsert of ``EVENTS_DDL`` rows into a table partitioned by day."""
    settings = LoadSettings(
        source_table="events",
        cast_query="select *, string(date(changed)) as day from",
        update_column="changed",
        selection_rule=Rule.TIMESTAMP,
        reference_file=workspace.reference_file(watermark),
        mode=Mode.UPSERT,
        primary_key=("id",),
        partition_column="day",
        target_table=f"{workspace.database}.events",
    )
    return replace(settings, **overrides)


def make_event_load(workspace, settings, events):
    return Load(
        workspace.spark,
        settings,
        FrameSource(local_frame(workspace.spark, events, EVENTS_DDL)),
    )
