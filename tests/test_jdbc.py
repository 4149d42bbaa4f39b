"""Tests for JDBC extraction, using an embedded Derby database private to this process."""

import zipfile
from dataclasses import replace
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keepstep import Database, JdbcSource, Load, Mode, Rule, SettingsError
from keepstep.bounded import local_frame
from keepstep.session import new_id
from keepstep.sources.extract import UPDATE_VALUE, Increment
from keepstep.sources.jdbc import build_range_predicates
from tests.support import (
    EVENTS_DDL,
    as_multiset,
    event_settings,
    march,
    physical_plan,
    with_days,
)

DDL = "ID bigint, COUNTER bigint, RATE double, AMOUNT decimal(18,2), CHANGED timestamp_ntz, NOTE string"
NOTES = ["", " ", "a ", "o'clock", "ß\n", "z"]
ROWS = [
    (
        number + (2**60 if number > 190 else 0),
        None if number % 11 == 0 else number // 4,
        number / 7,
        Decimal("9999999999999999.99") - number,
        datetime(2024, 2, 1 + number % 28, 2, 30, 0, number),
        NOTES[number % 6],
    )
    for number in range(200)
]


@pytest.fixture(scope="module")
def database(spark):
    # Dummy credentials for testing only.
    database = Database(
        f"jdbc:derby:memory:{new_id()};create=true", "reader", "made-up"
    )
    writer = local_frame(spark, ROWS, DDL).write.option(
        "createTableColumnTypes", "NOTE varchar(20)"
    )
    writer.jdbc(database.url, "samples", properties=database.properties())
    return database


def add_events(spark, database, table_name, events):
    events_df = local_frame(spark, events, EVENTS_DDL).toDF("ID", "CHANGED", "NOTE")
    events_df.write.jdbc(database.url, table_name, "append", database.properties())


@pytest.mark.parametrize(
    "split_column, connections",
    [
        (None, 1),
        ("counter", 1),
        ("counter", 8),
        ("counter", 70),
        ("rate", 3),
        ("amount", 4),
        ("changed", 5),
    ],
)
def test_reads_each_row_once_regardless_of_partitioning(
    spark, database, split_column, connections
):
    assert as_multiset(
        JdbcSource(spark, database, "samples", split_column, connections).extract()
    ) == as_multiset(ROWS)


def test_partitions_are_balanced_despite_key_gaps(spark, database):
    extract_df = JdbcSource(spark, database, "samples", "id", 8).extract()
    partition_sizes = as_multiset(extract_df.select(F.spark_partition_id())).values()
    assert list(partition_sizes) == pytest.approx([25] * 8, abs=1)


def test_timestamp_partitions_are_balanced_despite_outlier(spark, database):
    timestamps = [datetime(1971, 1, 1), *(march(day) for day in range(11, 30))]
    add_events(
        spark, database, "dated", [(1, timestamp, "") for timestamp in timestamps]
    )
    extract_df = JdbcSource(spark, database, "dated", "changed", 4).extract()
    assert (
        list(as_multiset(extract_df.select(F.spark_partition_id())).values()) == [5] * 4
    )


def test_string_split_column_requires_explicit_boundaries(spark, database):
    with pytest.raises(ValueError, match="must be given"):
        JdbcSource(spark, database, "samples", "note").extract()
    assert as_multiset(
        JdbcSource(spark, database, "samples", "note", cuts=["a", "o'clock"]).extract()
    ) == as_multiset(ROWS)


@pytest.mark.parametrize("split_column", [None, "id"])
@pytest.mark.parametrize(
    "increment, is_new",
    [
        (
            Increment("counter", Rule.INT, "40", "45"),
            lambda row: 40 < (row[1] or 0) < 45,
        ),
        (Increment("counter", Rule.INT, "99"), lambda row: False),
        (Increment("rate", Rule.DOUBLE, repr(100 / 7)), lambda row: row[2] > 100 / 7),
        (
            Increment("changed", Rule.TIMESTAMP, str(ROWS[50][4])),
            lambda row: row[4] > ROWS[50][4],
        ),
        (Increment("note", Rule.STRING, "o'clock"), lambda row: row[5] > "o'clock"),
    ],
    ids=["int", "nothing", "double", "timestamp", "string"],
)
def test_incremental_extract_bounds_are_exclusive(
    spark, database, split_column, increment, is_new
):
    extract_df = JdbcSource(spark, database, "samples", split_column).extract(
        increment=increment
    )
    assert as_multiset(extract_df.drop(UPDATE_VALUE)) == as_multiset(
        filter(is_new, ROWS)
    )


def test_incremental_filter_is_pushed_down(spark, database):
    extract_df = JdbcSource(spark, database, "samples").extract(
        "id", Increment("counter", Rule.INT, "40")
    )
    assert "Filter " not in physical_plan(extract_df)
    assert extract_df.drop(UPDATE_VALUE).columns == ["ID"]


def test_partitioned_extract_defers_concurrent_changes_to_next_run(spark, database):
    add_events(spark, database, "busy", [(1, march(2), "a"), (9, march(3), "b")])
    increment = Increment("changed", Rule.TIMESTAMP, "2024-03-01 00:00:00")
    extract_df = JdbcSource(spark, database, "busy", "id", 2).extract("id", increment)
    add_events(spark, database, "busy", [(5, march(4), "meanwhile")])

    assert as_multiset(extract_df.select("id")) == as_multiset([(1,), (9,)])


def test_load_syncs_jdbc_table_incrementally(spark, space, database):
    first_batch = [(1, march(2), "a "), (2, march(3), "")]
    second_batch = [(1, march(4), "ü" * 5000)]
    settings = replace(
        event_settings(space, database=database, split_column="id"),
        select_columns='id, changed, note, char(date(changed)) AS "DAY"',
        cast_query=None,
    )
    for events in (first_batch, second_batch):
        add_events(spark, database, "events", events)
        result = Load(spark, settings).run()
        assert result.batch_rows == len(events)
    assert as_multiset(result.table.read()) == as_multiset(
        with_days(first_batch[1:] + second_batch)
    )


def test_nanosecond_timestamps_do_not_drop_or_duplicate_rows(spark, space, database):
    connection = spark._jvm.java.sql.DriverManager.getConnection(
        database.url, database.user, database.password
    )
    statement = connection.createStatement()
    nanosecond_literal = "'2024-03-02 12:00:00.123456789'"
    statement.execute("CREATE TABLE fine (id int, changed timestamp)")
    statement.execute(
        f"INSERT INTO fine VALUES (1, '2024-03-02 08:00:00'), (2, {nanosecond_literal}), (3, {nanosecond_literal})"
    )
    connection.close()

    load = Load(
        spark,
        event_settings(
            space,
            database=database,
            source_table="fine",
            split_column="id",
            primary_key=(),
        ),
    )
    assert [load.run().batch_rows for _ in range(3)] == [3, 2, 2]
    assert as_multiset(load.target().read().select("id")) == as_multiset(
        [(1,), (2,), (3,)]
    )


@pytest.mark.parametrize(
    "key, mode, split_column",
    [
        (("note", "computed", "id"), Mode.REPLACE, "id"),
        (("note",), Mode.UPSERT, "changed"),
        ((), Mode.REPLACE, None),
    ],
)
def test_load_infers_split_column_and_balances_partitions(
    spark, space, database, key, mode, split_column
):
    settings = event_settings(
        space, database=database, source_table="samples", primary_key=key, mode=mode
    )
    source = Load(spark, settings).source
    partition_sizes = list(
        as_multiset(source.extract().select(F.spark_partition_id())).values()
    )
    assert source.split_column == split_column and partition_sizes == pytest.approx(
        [25] * 8 if split_column else [200], abs=1
    )


def test_loads_driver_jar_after_session_start(spark, database, tmp_path):
    compiler = spark._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(
        "public class ShippedDriver extends org.apache.derby.jdbc.EmbeddedDriver {}"
    )
    with zipfile.ZipFile(tmp_path / "shipped.jar", "w") as jar:
        jar.writestr(
            "ShippedDriver.class", bytes(compiler.getBytecodes()["ShippedDriver"])
        )
    custom_driver_db = replace(database, driver_class="ShippedDriver")

    with pytest.raises(Exception, match="ClassNotFound"):
        JdbcSource(spark, custom_driver_db, "samples").extract()
    assert as_multiset(
        JdbcSource(
            spark, replace(custom_driver_db, jar=jar.filename), "samples", "id"
        ).extract()
    ) == as_multiset(ROWS)


def test_range_boundaries_must_be_ascending():
    with pytest.raises(ValueError, match="rising"):
        build_range_predicates("id", [5, 3])


def test_missing_jar_raises_error(spark, space, database, tmp_path):
    missing_jar_db = replace(database, jar=str(tmp_path / "absent.jar"))
    with pytest.raises(FileNotFoundError, match="no JDBC jar"):
        JdbcSource(spark, missing_jar_db, "samples")
    with pytest.raises(SettingsError, match="jdbc_jar: no JDBC jar"):
        Load(spark, event_settings(space, database=missing_jar_db))


def test_settings_repr_omits_credentials(space):
    # Dummy URL and password for testing only.
    database = Database(
        "jdbc:postgresql://db.invalid/shop?password=made-up", "reader", "made-up"
    )
    assert "made-up" not in repr(event_settings(space, database=database))
    assert database.properties()["driver"] == "org.postgresql.Driver"
