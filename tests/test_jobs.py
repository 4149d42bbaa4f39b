"""Tests comparing job output with the equivalent SQL on sample and edge-case tables."""

from datetime import UTC, datetime

import pytest

from keepstep import Table
from keepstep.bounded import local_frame
from keepstep.jobs import (
    configured_loads,
    configured_loads_sql,
    member_batches,
    member_batches_sql,
    member_files,
    member_loads,
)
from keepstep.jobs.tables import read_table
from keepstep.jobs.workspace import Workspace
from tests.support import (
    assert_equals_sql,
    as_multiset,
    data_files,
    connect_duckdb,
    create_test_table,
)


def test_rows_share_one_utc_load_timestamp_within_run(spark, odd_dir):
    started_at = datetime.now(UTC).replace(microsecond=0)
    result_df = member_loads.extract_with_load_stamp(spark, odd_dir)
    [(loaded_at,)] = result_df.select("loaded_at").distinct().collect()

    assert (
        started_at
        <= datetime.strptime(loaded_at, "%Y-%m-%d %H:%M:%S").replace(tzinfo=UTC)
        <= datetime.now(UTC)
    )
    expected_sql = (
        "SELECT * EXCLUDE (vipstartdate), 'vip_source' AS source_name FROM vip_source"
    )
    assert_equals_sql(result_df.drop("loaded_at"), expected_sql, odd_dir)


@pytest.fixture
def job_table(monkeypatch):
    """Return a function that looks up a table by name in the job's most recently created workspace."""
    workspaces, original_init = [], Workspace.__init__

    def capture_workspace(workspace, *args):
        original_init(workspace, *args)
        workspaces.append(workspace)

    monkeypatch.setattr(Workspace, "__init__", capture_workspace)
    return lambda name: Table(workspaces[-1].spark, f"{workspaces[-1].database}.{name}")


def test_batch_replay_persists_final_rows(spark, odd_dir, job_table):
    member_batches.replay_batches_in_order(spark, odd_dir)
    table = job_table("vip_target")

    assert table.partition_column == "datestamp" and {
        path.suffix for path, _ in data_files(table)
    } == {".orc"}
    assert_equals_sql(
        table.read(),
        member_batches_sql.build_sequential_upsert_sql(
            member_batches_sql.LANDED_ROWS_WITH_BATCH_NO
        ),
        odd_dir,
    )


def test_batches_are_upserted_in_ascending_order(spark, space, odd_dir):
    members = space.target("vip_target", "datestamp")
    outcomes = member_batches.upsert_batches(
        members, member_batches.read_batches(spark, odd_dir)
    )

    assert [outcome[:2] for outcome in outcomes] == [
        (f"batch {batch_no}", "loaded") for batch_no in (-2, 0, 1, 5)
    ]
    assert_equals_sql(
        members.read(),
        member_batches_sql.build_sequential_upsert_sql(
            member_batches_sql.LANDED_ROWS_WITH_BATCH_NO
        ),
        odd_dir,
    )


def test_sync_by_position_ignores_column_names(spark, odd_dir):
    swapped_query = member_loads.POSITIONAL_CAST_QUERY.replace(
        "brand, viplevel", "viplevel, brand"
    )
    assert (
        not member_loads.sync_by_position(spark, odd_dir, swapped_query)
        .filter("viplevel = 'brand'")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "ids, found, unique",
    [([1, 3], True, True), ([None], False, False), ([3, 3], False, False)],
)
def test_upsert_validation_reports_batch_presence_and_key_uniqueness(
    spark, space, ids, found, unique
):
    ddl = "id int, vipstartdate string, datestamp string"
    members = create_test_table(
        space, [(1, "old", "a"), (2, "old", "a")], ddl, "datestamp"
    )
    report = member_files.upsert_and_validate(
        members, local_frame(spark, [(key, "new", "b") for key in ids], ddl)
    )
    assert (report.batch_found, report.keys_unique) == (found, unique)


def pending_batch(run_query, load_config, lower_bound):
    """Return the source rows a configured load should extract, projected to the target columns."""
    columns_by_source = {
        "audit_source": "* EXCLUDE (committed_at), created::DATE::VARCHAR",
        "wallet_source": "* EXCLUDE (turnover)",
    }
    member_columns = (
        "usrname, id, brand, viplevel, left(vipstartdate::VARCHAR, 19), vipstatus"
    )
    select_sql = f"SELECT {columns_by_source.get(load_config.source_table, member_columns)} FROM {load_config.source_table}"
    if load_config.overwrite_flag.lower() == "true":
        return run_query(select_sql).fetchall()
    return run_query(
        f"{select_sql} WHERE {load_config.update_column} > ?", [lower_bound]
    ).fetchall()


def expected_after_load(target_rows, batch, load_config, mode):
    """Return the expected rows after applying ``batch`` to ``target_rows`` in ``mode``."""
    key_slice = {"audit_source": slice(0, 1), "wallet_source": slice(0, 2)}.get(
        load_config.source_table, slice(1, 2)
    )
    if mode == "keep_latest":
        timestamped_rows = sorted(
            (row for row in target_rows + batch if row[4] is not None),
            key=lambda row: row[4],
        )
        max_timestamp_by_key = {row[key_slice]: row[4] for row in timestamped_rows}
        return [
            row
            for row in timestamped_rows
            if row[4] == max_timestamp_by_key[row[key_slice]]
        ]
    batch_keys = {
        row[key_slice]
        for row in batch
        if load_config.primary_key and None not in row[key_slice]
    }
    overwritten_partitions = {row[-1] for row in batch if mode == "partition_overwrite"}
    return batch + [
        row
        for row in target_rows
        if mode != "replace"
        and row[key_slice] not in batch_keys
        and row[-1] not in overwritten_partitions
    ]


def test_configured_loads_match_dry_runs_and_write_expected_rows(
    spark, sample_dir, job_table
):
    outcomes = {
        row.load_name: row
        for row in configured_loads.sync_all_configured_loads(
            spark, sample_dir
        ).collect()
    }
    run_query = connect_duckdb(sample_dir).execute
    validation_errors = dict(
        run_query(
            f"SELECT load_name, fault FROM ({configured_loads_sql.SETTINGS_VALIDATION_RESULTS})"
        ).fetchall()
    )
    watermarks = {
        path: text.splitlines()[0]
        for path, text in run_query("FROM reference_files").fetchall()
        if text
    }
    lower_bounds = {
        name: lower_bound
        for sql in (
            configured_loads_sql.PENDING_BY_TIME,
            configured_loads_sql.PENDING_BY_NUMBER,
        )
        for name, lower_bound in run_query(
            f"SELECT load_name, lower_bound FROM ({sql})"
        ).fetchall()
    }
    expected_by_table = {
        name: [
            (*row[:-1], row[-1] if row[-1] != "" else None)
            for row in run_query(f"FROM {name[5:]}").fetchall()
        ]
        for name in configured_loads.WAREHOUSE_TABLES
    }
    # Parse dates in Spark, because the cast queries rely on its rules for valid date strings.
    landed_df = read_table(spark, sample_dir, "vip_batches")
    start_dates_df = landed_df.selectExpr(
        "left(vipstartdate, 19)", "try_cast(vipstartdate AS date)"
    )
    parsed_dates = {
        start_time: day and day.isoformat()
        for start_time, day in start_dates_df.collect()
    }

    assert outcomes.keys() == validation_errors.keys()
    for load_config in (
        read_table(spark, sample_dir, "load_settings").orderBy("load_name").collect()
    ):
        outcome, lower_bound = outcomes[load_config.load_name], lower_bounds.get(
            load_config.load_name, watermarks.get(load_config.reference_file, "")
        )
        if expected_error := validation_errors[load_config.load_name] or (
            lower_bound is None and "reference_value"
        ):
            assert (outcome.status, outcome.problem.partition(":")[0]) == (
                "refused",
                expected_error,
            )
            continue
        batch = pending_batch(run_query, load_config, lower_bound)
        if load_config.source_table.startswith("vip"):
            batch = [
                (*row, parsed_dates.get(row[4], row[4] and row[4][:10]))
                for row in batch
            ]
        assert (outcome.status, outcome.batch_rows) == ("loaded", len(batch))
        assert (outcome.warning is not None) == (
            outcome.load_mode in ("keep_latest", "replace")
        )
        expected_by_table[load_config.target_table] = expected_after_load(
            expected_by_table[load_config.target_table],
            batch,
            load_config,
            outcome.load_mode,
        )
    for name, expected_rows in expected_by_table.items():
        assert as_multiset(job_table(name.replace(".", "__")).read()) == as_multiset(
            expected_rows
        )
