"""Jobs for the comma-separated member exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from keepstep.jobs.member_loads import KEY
from keepstep.jobs.tables import read_table
from keepstep.jobs.workspace import Workspace
from keepstep.plans import modes
from keepstep.plans.load import check_loaded
from keepstep.plans.text_load import load_lines
from keepstep.sinks.change import Change
from keepstep.sinks.table import Table
from keepstep.sources.delimited import LineFormat, read_lines

MEMBER_LINE_FORMAT = LineFormat(
    fields=(
        "usrname",
        "id",
        "brand",
        "viplevel",
        "vipstartdate",
        "vipstatus",
        "datestamp",
    ),
    number_fields=("id",),
    partition_field="datestamp",
)


def text_line_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export lines that a load would reject, truncate or store with id 0, with their error type."""
    return MEMBER_LINE_FORMAT.faults(read_table(spark, data_dir, "vip_lines"))


def load_member_files(workspace: Workspace, input_dir: str) -> Table:
    """Load the exports in ``input_dir`` into the external table ``members``, and bad lines into ``rejected_lines``."""
    lines_df = read_lines(workspace.spark, input_dir)
    schema = MEMBER_LINE_FORMAT.accepted(lines_df).schema
    members = workspace.create(
        "members", schema, "datestamp", location=workspace.path("external/members")
    )
    load_lines(
        lines_df,
        MEMBER_LINE_FORMAT,
        members,
        workspace.create("rejected_lines", lines_df.schema),
    )
    return members


def upsert_and_validate(members: Table, batch_df: DataFrame) -> Row:
    """Upsert ``batch_df``, then log and return whether all its rows were loaded and whether ids are unique."""
    with Change(members) as change:
        modes.upsert(change, batch_df, KEY)
    return check_loaded(members, batch_df, KEY, "vipstartdate")
