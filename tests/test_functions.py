"""Tests for column expressions: selection rules, strict parsing and timestamp formatting."""

from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from keepstep.bounded import local_frame
from keepstep.functions import times
from keepstep.functions.numbers import decimal_number, whole_number
from keepstep.functions.rules import Rule
from keepstep.functions.text import count_fields, first_line
from tests.support import session_settings

VALUE = "value"


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(spark, request):
    """Yield a helper that asserts a column function maps each key of ``expected`` to its value."""

    def assert_mapping(function, expected, data_type="string"):
        df = local_frame(
            spark, [(value,) for value in expected], f"{VALUE} {data_type}"
        )
        assert dict(df.select(VALUE, function(F.col(VALUE))).collect()) == expected

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_mapping


def test_timestamp_rule_parses_strictly(check):
    valid = {"2024-03-10 02:30:00.25": datetime(2024, 3, 10, 2, 30, 0, 250000)}
    malformed = [
        "2024-03-10",
        " 2024-03-10 02:30:00",
        "2023-02-29 08:00:00",
        "2024-03-10 02:30:00.",
        "",
        None,
    ]
    malformed += [
        "2024-03-10T02:30:00",
        "2024-03-10 24:00:00",
        "2024-03-10 02:30:00\n",
        "0000-01-01 00:00:00",
    ]
    check(Rule.TIMESTAMP.lower_bound, valid | dict.fromkeys(malformed))


def test_day_and_month_rules_match_calendar_boundaries(check):
    timestamps = [
        datetime(2015, 12, 25) + timedelta(hours=17 * step) for step in range(1200)
    ]
    one_second = timedelta(seconds=1)

    check(
        Rule.DAY.lower_bound,
        {str(ts): ts.replace(hour=0) - one_second for ts in timestamps},
    )
    check(
        Rule.MONTH.lower_bound,
        {
            str(ts): (ts - timedelta(days=1)).replace(day=1, hour=0) - one_second
            for ts in timestamps
        },
    )


def test_malformed_numeric_watermark_defaults_to_zero(check):
    malformed_cases = dict.fromkeys(["abc", "5.7", "2147483648", " 5", ""], 0)
    check(
        Rule.INT.lower_bound,
        {"+12": 12, "-2147483648": -(2**31), None: None} | malformed_cases,
    )
    check(
        Rule.DOUBLE.lower_bound,
        {" 1.5e3 ": 1500.0, "unset": 0.0, "NaN": 0.0, None: None},
    )


def test_string_rule_returns_input_unchanged(check):
    check(Rule.STRING.lower_bound, {text: text for text in ("", " a ", "o'clock")})


@pytest.mark.parametrize(
    "rule, data_type, values, text",
    [
        (
            Rule.TIMESTAMP,
            "timestamp_ntz",
            [datetime(2024, 3, 10, 2, 30), None],
            "2024-03-10 02:30:00.000000",
        ),
        (
            Rule.DAY,
            "timestamp_ntz",
            [datetime(2024, 1, 1, 0, 0, 0, 120)],
            "2024-01-01 00:00:00.000120",
        ),
        (
            Rule.MONTH,
            "date",
            [datetime(2024, 1, 5).date()],
            "2024-01-05 00:00:00.000000",
        ),
        (Rule.INT, "decimal(38,10)", [Decimal(9), Decimal(10)], "10"),
        (
            Rule.DOUBLE,
            "double",
            [0.1 + 0.2, float("nan"), float("inf")],
            "0.30000000000000004",
        ),
        (Rule.STRING, "string", ["Z", "a", None], "a"),
    ],
)
def test_next_watermark_is_parseable(spark, rule, data_type, values, text):
    updates_df = local_frame(
        spark, [(value,) for value in values], f"{VALUE} {data_type}"
    )
    watermark = rule.next_reference(F.col(VALUE))
    assert tuple(
        updates_df.agg(watermark, rule.parse(watermark).isNotNull()).first()
    ) == (text, True)


def test_whole_number(check):
    malformed = ["", "+", "1 ", "1\n", "1.0", "1e3", "1L", "٣", str(2**63)]
    check(
        whole_number,
        {"-0": 0, "0" * 30 + "7": 7, str(-(2**63)): -(2**63)}
        | dict.fromkeys(malformed),
    )


def test_decimal_number(check):
    malformed = [".", "1d", "0x10", "Infinity", "1e999", "\t1", "1e", "1 2"]
    check(
        decimal_number,
        {"5.": 5.0, ".5": 0.5, "  -1E-2 ": -0.01} | dict.fromkeys(malformed),
    )


def test_first_line(check):
    check(first_line, {" a \r\nb": " a ", "\nb": "", "a\rb": "a", "": None, None: None})


def test_count_fields_ignores_trailing_empty_fields(check):
    check(
        lambda line: count_fields(line, ","),
        {"": 0, ",,,": 0, " ": 1, "ü,,b,,": 3, ",a": 2, "a, ,": 2},
    )


def test_timestamp_formatting_ignores_session_time_zone(check):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 0, 999999)
    check(
        times.second_text,
        {dst_gap_ts: "2024-03-10 02:30:00", None: None},
        "timestamp_ntz",
    )
    check(times.day_text, {dst_gap_ts: "2024-03-10", None: None}, "timestamp_ntz")
    check(times.month_text, {dst_gap_ts: "2024-03", None: None}, "timestamp_ntz")


def test_leading_day(check):
    malformed = [
        "2024-02-30 10:00:00",
        "2024-3-7 10:00:00",
        "2024",
        "07/03/2024",
        "null",
        "",
        None,
    ]
    check(
        times.leading_day,
        {"2024-02-29T08": "2024-02-29", "2024-03-06": "2024-03-06"}
        | dict.fromkeys(malformed),
    )
