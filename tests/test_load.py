"""Tests for a single configured load: extraction, watermark updates and failure recovery."""

from dataclasses import replace
from decimal import Decimal

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from keepstep import FrameSource, Load, Mode, Rule, SettingsError, Step, Table
from keepstep.bounded import local_frame
from keepstep.sources import small_files
from keepstep.sources.reference_file import read_watermark, write_reference
from tests.support import (
    EVENTS_DDL,
    STORED_EVENTS_DDL,
    SimulatedFailure,
    as_multiset,
    data_files,
    make_event_load,
    event_settings,
    march,
    fail_at,
    create_test_table,
    table_names,
    with_days,
)

OLD = [
    (1, march(1, 8), "old"),
    (2, march(1, 12), "on the bound"),
    (None, march(1, 9), "keyless"),
]
NEW = [(1, march(2), "new"), (3, march(3), "new"), (None, march(3), "keyless")]
SOURCE = [*OLD[1:], *NEW, (4, None, "undated")]
LOADED = with_days([*OLD[1:], *NEW])
LATEST_WATERMARK = "2024-03-03 12:00:00.000000"


@pytest.fixture
def target(space):
    return create_test_table(space, with_days(OLD), STORED_EVENTS_DDL, "day")


@pytest.fixture
def settings(space, target):
    return event_settings(
        space, target_table=target.name, staging_database=space.database
    )


def test_rerun_leaves_files_and_watermark_unchanged(space, settings, target):
    load = make_event_load(space, settings, SOURCE)
    first_result = load.run()
    files_before = data_files(target)
    second_result = load.run()

    assert (first_result.batch_rows, first_result.reference) == (3, LATEST_WATERMARK)
    assert (second_result.batch_rows, second_result.reference) == (0, LATEST_WATERMARK)
    assert as_multiset(target.read()) == as_multiset(LOADED)
    assert data_files(target) == files_before


@pytest.mark.parametrize("point", Step)
def test_restarted_load_matches_uninterrupted_load(
    spark, space, settings, target, point
):
    with pytest.raises(SimulatedFailure):
        make_event_load(space, settings, SOURCE).run(on_step=fail_at(point))
    assert (read_watermark(spark, settings.reference_file) == LATEST_WATERMARK) == (
        point is Step.BOOKMARKED
    )

    result = make_event_load(space, settings, SOURCE).run()
    assert (result.reference, result.resumed) == (
        LATEST_WATERMARK,
        point is not Step.STAGED,
    )
    assert as_multiset(target.read()) == as_multiset(LOADED)
    assert len(table_names(spark, space.database)) == 1


def test_rows_keys_and_watermark_come_from_same_extract(spark, space, settings, target):
    source_table = create_test_table(space, SOURCE, EVENTS_DDL)
    updated_rows = [(2, march(9), "changed meanwhile")]

    def rewrite_source(step):
        if step is Step.STAGED:
            source_table.overwrite_partitions(
                local_frame(spark, updated_rows, EVENTS_DDL)
            )

    settings = replace(settings, source_table=source_table.name)
    assert (
        Load(spark, settings).run(on_step=rewrite_source).reference == LATEST_WATERMARK
    )
    assert as_multiset(target.read()) == as_multiset(LOADED)

    Load(spark, settings).run()
    assert as_multiset(target.read()) == as_multiset(
        [row for row in LOADED if row[0] != 2] + with_days(updated_rows)
    )


def test_task_retries_do_not_double_count_rows(spark, settings, target):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("made up for the test: the connection was lost")

    flaky_df = local_frame(spark, SOURCE, EVENTS_DDL).mapInArrow(
        fail_first_attempt, EVENTS_DDL
    )
    result = Load(spark, settings, FrameSource(flaky_df)).run()

    assert (result.batch_rows, result.reference) == (3, LATEST_WATERMARK)
    assert as_multiset(target.read()) == as_multiset(LOADED)


def test_initial_load_creates_database_and_external_table(spark, space):
    settings = event_settings(
        space,
        target_table=f"{space.database}_new.events",
        target_database_location=space.path("new"),
        target_location=space.path("elsewhere"),
        storage_format="parquet",
    )
    table = make_event_load(space, settings, SOURCE).run().table

    assert table.is_external and table.location.endswith(space.path("elsewhere"))
    assert table.partitions() == {"2024-03-02", "2024-03-03"}
    assert {path.suffix for path, _ in data_files(table)} == {".parquet"}


def test_watermark_advances_when_update_column_is_not_selected(space):
    settings = event_settings(
        space, select_columns="id, upper(note) AS DAY", cast_query=None
    )
    result = make_event_load(space, settings, SOURCE).run()

    assert as_multiset(result.table.read()) == as_multiset(
        [(1, "NEW"), (3, "NEW"), (None, "KEYLESS")]
    )
    assert result.reference == LATEST_WATERMARK


def test_full_load_does_not_require_watermark_file(space, settings, target):
    result = make_event_load(
        space,
        replace(settings, mode=Mode.REPLACE, reference_file=space.path("none")),
        SOURCE,
    ).run()

    assert as_multiset(target.read()) == as_multiset(with_days(SOURCE))
    assert result.reference is None and not small_files.exists(
        space.spark, space.path("none")
    )


@pytest.mark.parametrize(
    "text, differences, fault",
    [
        ("", {}, "reference"),
        ("14/02/2024 16:45", {}, "reference_value"),
        (
            "unset",
            {
                "selection_rule": Rule.INT,
                "update_column": "id",
                "strict_reference": True,
            },
            "reference_value",
        ),
        ("2024-03-01 12:00:00", {"primary_key": ("id", "absent")}, "primary_key"),
        ("2024-03-01 12:00:00", {"partition_column": "note"}, "partition_column"),
    ],
)
def test_invalid_load_is_rejected_before_any_write(
    spark, space, settings, target, text, differences, fault
):
    small_files.write_text(spark, settings.reference_file, text)
    files_before = data_files(target)
    with pytest.raises(SettingsError) as exc_info:
        make_event_load(space, replace(settings, **differences), SOURCE).run()

    assert exc_info.value.fault == fault
    assert data_files(target) == files_before


def test_malformed_numeric_watermark_reloads_from_zero_with_warning(space, caplog):
    settings = event_settings(
        space, "unset", selection_rule=Rule.INT, update_column="id"
    )
    result = make_event_load(
        space, settings, [(-1, None, ""), (0, None, ""), (9, None, ""), (10, None, "")]
    ).run()

    assert (result.batch_rows, result.reference) == (2, "10")
    assert "counts as 0" in caplog.text


@pytest.mark.parametrize(
    "reference", ["new' OR '1'='1", "new\\", "new ${env:HOME} {rows}"]
)
def test_string_watermark_is_treated_as_literal(space, reference):
    settings = event_settings(
        space, reference, selection_rule=Rule.STRING, update_column="note"
    )
    result = make_event_load(space, settings, SOURCE).run()
    assert (result.batch_rows, result.reference) == (2, "undated")


def test_columns_can_be_matched_by_position(space, settings, target):
    mismatched_settings = replace(
        settings,
        cast_query="select id + 0, changed, note as remark, date(changed) from",
    )
    with pytest.raises(ValueError, match="doesn't fit"):
        make_event_load(space, mismatched_settings, SOURCE).run()

    load = make_event_load(
        space, replace(mismatched_settings, match_by_position=True), SOURCE
    )
    assert load.preview().columns == target.schema.names
    load.run()
    assert as_multiset(target.read()) == as_multiset(LOADED)


def test_schema_evolution_is_opt_in(space, settings):
    extra_column_settings = replace(
        settings,
        cast_query="select *, length(note) as size, string(date(changed)) as day from",
    )
    with pytest.raises(ValueError, match=r"adds \['size'\]"):
        make_event_load(space, extra_column_settings, SOURCE).run()

    table = (
        make_event_load(
            space, replace(extra_column_settings, add_new_columns=True), SOURCE
        )
        .run()
        .table
    )
    assert as_multiset(table.read().select("id", "size")) == as_multiset(
        [(2, None), (None, None), (1, 3), (3, 3), (None, 7)]
    )


@pytest.mark.parametrize(
    "day",
    ["string(date(changed)) as dai", "repeat('x', 300) as day"],
    ids=["name", "value"],
)
def test_rejected_load_does_not_evolve_schema(spark, space, settings, target, day):
    extra_column_settings = replace(
        settings, cast_query=f"select *, 1 as size, {day} from", add_new_columns=True
    )
    with pytest.raises(Exception, match="doesn't fit|too long"):
        make_event_load(space, extra_column_settings, SOURCE).run()
    assert Table(spark, target.name).schema == target.schema and as_multiset(
        target.read()
    ) == as_multiset(with_days(OLD))


def test_match_by_position_rejects_column_count_mismatch(space, settings, target):
    files_before = data_files(target)
    with pytest.raises(SettingsError, match="3 columns for 4"):
        make_event_load(
            space, replace(settings, cast_query=None, match_by_position=True), SOURCE
        ).run()
    assert data_files(target) == files_before


def test_warns_when_partition_flag_is_off_for_partitioned_target(
    space, settings, caplog
):
    assert make_event_load(space, settings, SOURCE).run().warning is None
    warning = (
        make_event_load(space, replace(settings, mode=Mode.REPLACE), SOURCE)
        .run()
        .warning
    )
    assert "partition flag is off" in warning and warning in caplog.text


@pytest.mark.parametrize(
    "differences",
    [{}, {"primary_key": ()}, {"mode": Mode.KEEP_LATEST}],
    ids=["upsert", "keyless", "keep latest"],
)
@pytest.mark.parametrize(
    "rule, reference, data_type, values",
    [
        (Rule.DAY, "2024-03-01 00:00:00", "timestamp_ntz", [march(2, 8), march(2)]),
        (Rule.MONTH, "2024-03-01 00:00:00", "timestamp_ntz", [march(2), march(9)]),
        (Rule.INT, "0", "bigint", [5, 3_000_000_000]),
        (Rule.INT, "0", "decimal(3,1)", [Decimal(5), Decimal("7.5")]),
        (Rule.DOUBLE, "0", "double", [0.5, float("nan")]),
        (Rule.STRING, "a", "string", ["b", "c\nd"]),
    ],
    ids=["day", "month", "wide counter", "fraction", "not a number", "line break"],
)
def test_reprocessing_rows_is_idempotent(
    spark, space, rule, reference, data_type, values, differences
):
    rows = [(1, values[0], "a"), (2, values[1], "a"), *[(None, values[1], "b")] * 2]
    source = FrameSource(
        local_frame(spark, rows, f"id int, changed {data_type}, day string")
    )
    load = Load(
        spark,
        event_settings(
            space, reference, selection_rule=rule, cast_query=None, **differences
        ),
        source,
    )
    files_before = data_files(load.run().table)

    assert all(load.run().batch_rows for _ in range(2))
    assert (
        load.target().read().count() == 4 and data_files(load.target()) == files_before
    )


@pytest.mark.parametrize("keys", [("id",), ()], ids=["upsert", "keyless"])
def test_overlapping_extract_loads_late_arriving_and_updated_rows(space, keys):
    settings = event_settings(space, selection_rule=Rule.DAY, primary_key=keys)
    duplicate_row = (None, march(2), "twin")
    first_batch = [(1, march(2), "old"), duplicate_row]
    second_batch = [
        (1, march(2), "changed"),
        (2, march(2, 8), "late"),
        duplicate_row,
        duplicate_row,
    ]
    make_event_load(space, settings, first_batch).run()
    table = make_event_load(space, settings, second_batch).run().table
    assert as_multiset(table.read()) == as_multiset(
        with_days(second_batch + ([] if keys else first_batch[:1]))
    )


@pytest.mark.parametrize(
    "rule, data_type, values, newest",
    [
        (Rule.INT, "string", ["999", "1000"], "1000"),
        (Rule.INT, "string", ["7", "3000000000"], "3000000000"),
        (Rule.STRING, "int", [999, 1000], "999"),
    ],
)
def test_filter_and_watermark_use_same_ordering(
    spark, space, rule, data_type, values, newest
):
    source = FrameSource(
        local_frame(
            spark,
            [(value, "a") for value in values],
            f"changed {data_type}, day string",
        )
    )
    load = Load(
        spark,
        event_settings(
            space, "0", selection_rule=rule, cast_query=None, primary_key=()
        ),
        source,
    )
    first_result = load.run()
    assert (
        first_result.batch_rows,
        first_result.reference,
        load.run().table.read().count(),
    ) == (2, newest, 2)


def test_deduplicate_batch_keeps_latest_version_per_key(space, settings, target):
    make_event_load(
        space,
        replace(settings, deduplicate_batch=True),
        [*SOURCE, (3, march(2), "overtaken")],
    ).run()
    assert as_multiset(target.read()) == as_multiset(LOADED)


def test_column_names_in_settings_are_case_insensitive(space, settings, target):
    uppercase_settings = replace(
        settings, primary_key=("ID",), partition_column="DAY", update_column="CHANGED"
    )
    make_event_load(space, uppercase_settings, SOURCE).run()
    assert as_multiset(target.read()) == as_multiset(LOADED)


def test_preview_writes_nothing(spark, space):
    preview_df = make_event_load(space, event_settings(space), SOURCE).preview(2)

    assert [tuple(row) for row in preview_df.collect()] == with_days([NEW[0], NEW[2]])
    assert table_names(spark, space.database) == set()


def test_timezone_aware_timestamps_are_compared_in_session_timezone(spark, space):
    tz_aware_df = local_frame(spark, SOURCE, EVENTS_DDL).withColumn(
        "changed", F.col("changed").cast("timestamp")
    )
    load = Load(spark, event_settings(space), FrameSource(tz_aware_df))
    assert [
        (result.batch_rows, result.reference) for result in (load.run(), load.run())
    ] == [(3, LATEST_WATERMARK), (0, LATEST_WATERMARK)]


def test_watermark_file_can_be_edited_manually(spark, tmp_path):
    path = tmp_path / "state" / "reference.txt"
    assert read_watermark(spark, str(path)) is None
    write_reference(spark, str(path), "1")
    write_reference(spark, str(path), "2")
    assert [(file, file.read_text()) for file in path.parent.iterdir()] == [
        (path, "2\n")
    ]

    path.write_bytes("\N{BYTE ORDER MARK} 3 \r\nset by hand".encode())
    assert read_watermark(spark, str(path)) == " 3 "

    path.write_bytes(b"4\n" + b"\xff" * (2 << 20))
    assert read_watermark(spark, str(path)) == "4"


def test_watermark_path_can_be_job_output_directory(spark, tmp_path):
    for name, text in {
        "_SUCCESS": "done",
        "part-0": "",
        "part-1": "5\n",
        "part-2": "6\n",
    }.items():
        (tmp_path / name).write_text(text)
    assert read_watermark(spark, str(tmp_path)) == "5"

    write_reference(spark, str(tmp_path), "7")
    assert read_watermark(spark, str(tmp_path)) == "7"
