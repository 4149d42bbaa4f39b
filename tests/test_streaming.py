"""Test that streaming loads produce the same tables regardless of batch boundaries, input order or replays."""

import os
import random

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from keepstep import Table, apply_arrivals, modes
from keepstep.functions.times import day_text
from keepstep.jobs import continuous_loads, continuous_loads_sql
from keepstep.jobs.member_files import MEMBER_LINE_FORMAT, load_member_files
from keepstep.jobs.tables import SCHEMAS, table_path
from keepstep.plans.text_load import audit_file_counts
from keepstep.sinks import journal
from keepstep.sources.delimited import stream_lines
from keepstep.streaming.progress import start_metrics_stream, partition_progress
from tests.support import assert_equals_sql, as_multiset, data_files


@pytest.fixture
def pieces(odd_dir):
    """Return a function that splits a table into three chunks of randomly ordered rows."""

    def split_table(table_name):
        arrow_table = pq.read_table(table_path(odd_dir, table_name))
        indices = random.Random(5).sample(range(len(arrow_table)), len(arrow_table))
        return [arrow_table.take(indices[offset::3]) for offset in range(3)]

    return split_table


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that streams one chunk per micro-batch, with a restart that replays the second batch."""

    def run_stream(table_name, chunks, start_query):
        landing_dir = tmp_path / "landing"
        checkpoint_dir = tmp_path / "checkpoint"
        landing_dir.mkdir()
        stream_df = (
            spark.readStream.schema(SCHEMAS[table_name])
            .option("maxFilesPerTrigger", 1)
            .parquet(str(landing_dir))
        )
        for batch_id, chunk in enumerate(chunks):
            pq.write_table(chunk, landing_dir / f"{batch_id}.parquet")
            os.utime(landing_dir / f"{batch_id}.parquet", (batch_id + 1, batch_id + 1))
            if batch_id == 1:
                start_query(stream_df, str(checkpoint_dir)).awaitTermination()
                for commit_file in (checkpoint_dir / "commits").glob("*1*"):
                    commit_file.unlink()
        query = start_query(stream_df, str(checkpoint_dir))
        query.awaitTermination()
        assert [progress.batchId for progress in query.recentProgress] == list(
            range(1, len(chunks))
        )

    return run_stream


def test_upsert_keeps_latest_batch_regardless_of_arrival_order(
    space, odd_dir, pieces, deliver
):
    target = continuous_loads.create_members_with_batch_no(space)
    deliver(
        "vip_batches",
        pieces("vip_batches"),
        lambda df, checkpoint: continuous_loads.start_member_upsert(
            df, target, checkpoint
        ),
    )
    assert_equals_sql(
        continuous_loads.read_members_with_batch_no(target),
        continuous_loads_sql.LAST_BATCH_PER_ID,
        odd_dir,
    )


def test_per_batch_overwrite_matches_combined_overwrite(space, odd_dir, deliver):
    target = continuous_loads.create_members_with_batch_no(space)
    source = pq.read_table(table_path(odd_dir, "vip_batches"))
    batches = [
        source.filter(pc.field("batch_no") == batch_no)
        for batch_no in sorted(set(source["batch_no"].to_pylist()))
    ]
    deliver(
        "vip_batches",
        batches,
        lambda df, checkpoint: continuous_loads.start_member_overwrite(
            df, target, checkpoint
        ),
    )
    assert_equals_sql(
        continuous_loads.read_members_with_batch_no(target),
        continuous_loads_sql.LAST_BATCH_PER_ID_AND_DAY,
        odd_dir,
    )


def test_late_rows_do_not_overwrite_newer_rows(space, odd_dir, pieces, deliver):
    target = space.target("vip_target")
    deliver(
        "vip_batches",
        pieces("vip_batches"),
        lambda df, checkpoint: continuous_loads.start_member_keep_latest(
            df, target, checkpoint
        ),
    )
    assert_equals_sql(target.read(), continuous_loads_sql.LATEST_START_PER_ID, odd_dir)


def test_append_deduplicates_redelivered_entries(space, odd_dir, pieces, deliver):
    target = space.target("audit_target", "datestamp")
    chunks = pieces("audit_source")
    files_before = data_files(target)
    deliver(
        "audit_source",
        [*chunks, chunks[0]],
        lambda df, checkpoint: continuous_loads.start_audit_append(
            df, target, checkpoint
        ),
    )

    assert_equals_sql(
        target.read(), continuous_loads_sql.AUDIT_WITH_MISSING_ENTRIES, odd_dir
    )
    assert data_files(target) > files_before


def test_every_line_is_loaded_or_rejected_exactly_once(space, odd_dir, pieces, deliver):
    lines_df = space.read("vip_lines")
    members = space.create(
        "members",
        MEMBER_LINE_FORMAT.accepted(lines_df, "file_name").schema,
        "datestamp",
    )
    rejects = space.create("rejects", lines_df.schema)
    deliver(
        "vip_lines",
        pieces("vip_lines"),
        lambda df, checkpoint: continuous_loads.start_line_ingest(
            df, members, rejects, checkpoint
        ),
    )

    report = audit_file_counts(members.read(), rejects.read(), "id", "vipstartdate")
    renamed_df = report.withColumnsRenamed(
        {"zero_keys": "zero_ids", "newest": "newest_start"}
    )
    assert_equals_sql(renamed_df, continuous_loads_sql.LINE_COUNTS_PER_FILE, odd_dir)


def test_streaming_metrics_survive_restart(space, odd_dir, pieces, deliver):
    def compute_metrics(entries_df):
        dated_df = entries_df.withColumn("datestamp", day_text(F.col("created")))
        return partition_progress(dated_df, "datestamp", "created", "committed_at")

    table = space.create("progress", compute_metrics(space.read("audit_source")).schema)
    deliver(
        "audit_source",
        pieces("audit_source"),
        lambda df, checkpoint: start_metrics_stream(
            compute_metrics(df), table, checkpoint
        ),
    )

    renamed_df = table.read().withColumnRenamed("newest", "newest_created")
    assert_equals_sql(renamed_df, continuous_loads_sql.PROGRESS_PER_DAY, odd_dir)


def test_failure_between_write_and_state_update_does_not_duplicate_lines(
    spark, space, tmp_path, monkeypatch
):
    (tmp_path / "a.txt").write_text("same\nsame\n")
    lines_df = stream_lines(spark, str(tmp_path))
    targets = {space.create("lines", lines_df.schema): modes.append}

    def raise_disk_full(*_):
        raise OSError("made up for the test: the disk is full")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk is full"
    ):
        patch.setattr(journal, "write_reference", raise_disk_full)
        apply_arrivals(lines_df, targets, space.path("checkpoint")).awaitTermination()
    apply_arrivals(lines_df, targets, space.path("checkpoint")).awaitTermination()

    assert [as_multiset(table.read()) for table in targets] == [
        as_multiset([("a.txt", "same")] * 2)
    ]


def test_text_load_quarantines_invalid_lines(spark, space, tmp_path):
    # The member records and malformed lines are synthetic test data.
    oversized_line = "bo,9,b,1,,Active," + "x" * 300
    lines = f'"ann, 7,b,NULL,,Active,2024/01/08,extra\r\n\r\ncut,8\n{oversized_line}'
    (tmp_path / "new members+1%.txt").write_bytes(lines.encode())
    for _ in range(2):
        members = load_member_files(space, str(tmp_path))

    assert as_multiset(members.read()) == as_multiset(
        [('"ann', 0, "b", "NULL", "", "Active", "2024/01/08")]
    )
    rejected_df = Table(spark, f"{space.database}.rejected_lines").read()
    assert as_multiset(rejected_df) == as_multiset(
        ("new members+1%.txt", line) for line in ("", "cut,8", oversized_line)
    )
