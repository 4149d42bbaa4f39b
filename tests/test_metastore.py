"""Tests for loading tables created with Hive DDL, using an embedded metastore private to this process."""

import pytest

from keepstep import Mode, Step, Table
from keepstep.bounded import local_frame
from keepstep.jobs.workspace import Workspace
from keepstep.metastore import with_metastore
from tests.support import (
    STORED_EVENTS_DDL,
    SimulatedFailure,
    as_multiset,
    make_event_load,
    event_settings,
    folder_of,
    march,
    fail_at,
)

STORED = [
    (1, march(1), "moves", "2024-02-01"),
    (2, march(1), "stays", "2024-02-01"),
    (3, march(1), "leaves its day empty", "2024-02-02"),
    (4, march(1), "moves", None),
    (5, march(1), "stays", None),
    (None, march(1), "keyless", "2024-03-02"),
]
SOURCE = [
    (1, march(2), "new"),
    (3, march(3), "new"),
    (4, march(3), "new"),
    (None, march(2), "new"),
]
RETAINED_BY_MODE = {
    Mode.UPSERT: ("stays", "keyless"),
    Mode.KEEP_LATEST: ("stays",),
    Mode.REPLACE: (),
}


@pytest.mark.parametrize("mode", RETAINED_BY_MODE)
@pytest.mark.parametrize(
    "storage", ["STORED AS ORC", "ROW FORMAT DELIMITED FIELDS TERMINATED BY ';'"]
)
def test_resumes_interrupted_load_into_external_hive_table(spark, storage, mode):
    space = Workspace(with_metastore(spark), "")
    settings = event_settings(space, mode=mode)
    day_column_ddl = (
        ") PARTITIONED BY (day string" if mode.is_partitioned else ", day string"
    )
    space.spark.sql(
        f"CREATE EXTERNAL TABLE {settings.target_table} (id int, changed string, note string{day_column_ddl}) "
        f"{storage} LOCATION '{space.path('events')}' TBLPROPERTIES ('orc.compress' = 'zlib')"
    )
    table = Table(space.spark, settings.target_table)
    table.append(local_frame(space.spark, STORED, STORED_EVENTS_DDL))

    with pytest.raises(SimulatedFailure):
        make_event_load(space, settings, SOURCE).run(on_step=fail_at(Step.MOVED))
    recovered_table = make_event_load(space, settings, SOURCE).run().table

    expected_rows = [
        (key, note, day)
        for key, _, note, day in STORED
        if note in RETAINED_BY_MODE[mode]
    ]
    expected_rows += [
        (key, note, changed.date().isoformat()) for key, changed, note in SOURCE
    ]
    assert as_multiset(
        recovered_table.read().select("id", "note", "day")
    ) == as_multiset(expected_rows)
    assert recovered_table.partitions() == (
        {day for *_, day in expected_rows} if mode.is_partitioned else {None}
    )
    assert recovered_table.is_external and recovered_table.location == table.location
    assert all(".zlib." in path.name for path in folder_of(table).rglob("*.orc"))


def test_embedded_metastore_does_not_modify_original_session(spark):
    hive_session = with_metastore(spark)
    assert with_metastore(
        hive_session
    ) is hive_session and not spark.catalog.databaseExists(
        Workspace(hive_session, "").database
    )
    assert hive_session.conf.get("spark.sql.session.timeZone") == spark.conf.get(
        "spark.sql.session.timeZone"
    )
