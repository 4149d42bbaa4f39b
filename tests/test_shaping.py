"""Tests for the transformations that prepare an extract for loading."""

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.types import StructType

from keepstep.bounded import local_frame
from keepstep.operators.shaping import (
    align_by_name,
    cast_extract,
    first_rows,
    with_audit_columns,
)
from tests.support import as_multiset


def test_cast_extract_without_query_only_lowercases_column_names(spark):
    extract_df = local_frame(spark, [(1, "a")], "ID int, `Net.Name` string")
    for empty_query in (None, "", "  "):
        assert cast_extract(extract_df, empty_query).first().asDict() == {
            "id": 1,
            "net.name": "a",
        }


def test_rejects_column_names_that_collide_when_lowercased(spark):
    with pytest.raises(ValueError, match="collide in lower case: id"):
        cast_extract(spark.sql("SELECT 1 AS ID, 2 AS id"))


def test_cast_query_is_run_as_written(spark):
    extract_df = local_frame(spark, [("2024-01-02 03:04:05",)] * 2, "STARTED string")
    query = " SELECT DISTINCT to_date(started) AS Day, started RLIKE '^[0-9]{4}' AS dated\nFROM "
    batch_df = cast_extract(extract_df, query)
    assert batch_df.columns == ["day", "dated"]
    assert as_multiset(batch_df) == as_multiset([(date(2024, 1, 2), True)])


def test_cast_query_must_end_in_from(spark):
    with pytest.raises(ValueError, match="must end in 'from'"):
        cast_extract(spark.range(1), "select id as valid_from")


def test_align_by_name_reorders_and_casts_columns(spark):
    batch_df = local_frame(
        spark, [(date(2024, 1, 2), "x", 1)], "DAY date, name string, id int"
    )
    schema = StructType.fromDDL("id bigint, Name string, day string")
    aligned_df = align_by_name(batch_df, schema)
    assert aligned_df.schema == schema
    assert as_multiset(aligned_df) == as_multiset([(1, "x", "2024-01-02")])


@pytest.mark.parametrize("ddl", ["id int", "id int, name string, extra int"])
def test_align_by_name_rejects_missing_or_extra_columns(spark, ddl):
    with pytest.raises(ValueError, match="doesn't fit"):
        align_by_name(
            local_frame(spark, [], ddl), StructType.fromDDL("id int, name string")
        )


def test_first_rows_breaks_ties_deterministically(spark):
    rows = [(1, "c"), (1, "a"), (0, "z"), (1, "b")]
    for input_rows in (rows, rows[::-1]):
        result_df = first_rows(
            local_frame(spark, input_rows, "at int, name string"), 2, ["at"]
        )
        assert list(map(tuple, result_df.collect())) == [(0, "z"), (1, "a")]


def test_audit_timestamp_is_in_utc(spark):
    loaded_at = datetime(2024, 3, 1, 1, 0, 0, 900000, timezone(timedelta(hours=2)))
    assert tuple(with_audit_columns(spark.range(1), "members", loaded_at).first()) == (
        0,
        "members",
        "2024-02-29 23:00:00",
    )
