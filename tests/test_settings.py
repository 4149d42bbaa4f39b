"""Tests for load settings parsing, bulk validation and the CLI."""

import json

import pytest

from keepstep import LoadSettings, Mode, Rule, SettingsError, cli
from keepstep.jobs import configured_loads
from keepstep.jobs.tables import read_table
from tests.support import (
    EVENTS_DDL,
    STORED_EVENTS_DDL,
    as_multiset,
    march,
    create_test_table,
    with_days,
)

SOURCE = [(1, march(1), "a"), (2, march(2), "b"), (3, march(9), "c")]
STALE = [(1, march(1), "stale"), (7, march(1), "deleted")]


@pytest.fixture
def target(space):
    return create_test_table(space, with_days(STALE), STORED_EVENTS_DDL, "day")


@pytest.fixture
def text(space, target):
    return {
        "source_table": create_test_table(space, SOURCE, EVENTS_DDL).name,
        "cast_query": "select *, string(date(changed)) as day from",
        "update_column": "changed",
        "selection_rule": "timestamp",
        "reference_file": space.reference_file("2024-03-01 13:00:00"),
        "primary_key": "id",
        "partition_column": "day",
        "partition_flag": "TRUE",
        "overwrite_flag": "False",
        "target_table": target.name,
    }


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_dry_run_and_settings_parser_report_same_first_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    non_empty_files = {
        row.file_path
        for row in read_table(spark, data_dir, "reference_files").collect()
        if row.file_text
    }

    def validate_row(row):
        raw_settings = row.asDict() | {
            "reference_file": (
                row.reference_file if row.reference_file in non_empty_files else None
            )
        }
        try:
            return row.load_name, LoadSettings.from_text(raw_settings).mode, None
        except SettingsError as error:
            return row.load_name, None, error.fault

    expected = map(validate_row, read_table(spark, data_dir, "load_settings").collect())
    assert as_multiset(
        configured_loads.validate_load_settings(spark, data_dir)
    ) == as_multiset(expected)


@pytest.mark.parametrize(
    "name, value",
    [
        ("cast_query", "select * from events"),
        ("storage_format", "orc; drop"),
        ("staging_database", "a b"),
        ("connections", "many"),
        ("deduplicate_batch", "true"),
        ("check_after_load", "true"),
        ("strict_reference", "yes"),
    ],
)
def test_rejects_invalid_optional_settings(name, value):
    raw_settings = {
        "source_table": "s",
        "target_table": "t",
        "partition_flag": "false",
        "overwrite_flag": "true",
    }
    with pytest.raises(SettingsError) as exc_info:
        LoadSettings.from_text(raw_settings | {name: value})
    assert exc_info.value.fault == name


def test_version_group_defaults_to_primary_key_then_partition_column():
    common = {
        "source_table": "s",
        "target_table": "t",
        "mode": Mode.KEEP_LATEST,
        "partition_column": "day",
    }
    common |= {
        "update_column": "changed",
        "selection_rule": Rule.DAY,
        "reference_file": "state.txt",
    }

    assert LoadSettings(**common).version_group == ("day",)
    assert LoadSettings(**common, primary_key=("id",)).version_group == ("id",)
    assert LoadSettings(
        **common, primary_key=("id",), keep_latest_by=("day",)
    ).version_group == ("day",)


def test_cli_prints_usage_without_arguments(capsys):
    assert cli.main([]) == 0
    assert capsys.readouterr().out.startswith("usage:")


def test_cli_fails_on_missing_settings_file(spark, tmp_path):
    assert cli.main([str(tmp_path / "absent.properties")], spark) == 1
