from datetime import date, datetime

import pytest

from holdfast.functions.dates import calendar_parts, month_key, period_key
from holdfast.functions.parsing import (
    parse_decimal,
    parse_integer,
    parse_request_date,
    parse_timestamp,
)
from tests.support import evaluate_expression


@pytest.mark.parametrize(
    ("parse", "accepted", "rejected"),
    [
        (
            parse_decimal,
            {" -12.50 ": -12.5, "+3": 3.0},
            ["$12", "1,234.5", "1e3", ".5", "5.", "1\n", "\t1", "١", "NaN", ""],
        ),
        (
            parse_integer,
            {" +85 ": 85, str(-(2**63)): -(2**63)},
            ["8.5", str(2**63), "1_0"],
        ),
        (
            parse_timestamp,
            {
                "2024-02-29": datetime(2024, 2, 29),
                " 2023-03-12 02:30:00": datetime(2023, 3, 12, 2, 30),
            },
            [
                "2023-02-30",
                "2023-2-3",
                "2023-02-03T10:00:00",
                "2023-02-03 24:00:00",
                "0000-01-01",
                "N/A",
            ],
        ),
        (
            parse_request_date,
            {"2022-03-01-10.11.12.123456": date(2022, 3, 1)},
            [
                "2022-02-30-10.11.12.123456",
                "2022-03-01-25.11.12.123456",
                "2022-03-01-10.11.12.123",
                "2022-03-01",
            ],
        ),
    ],
)
def test_parsers_accept_only_exact_formats(strained, parse, accepted, rejected):
    results = evaluate_expression(strained, parse("x"), [*accepted, *rejected, None])
    assert results == [*accepted.values(), *[None] * (len(rejected) + 1)]


def test_month_keys_handle_year_boundaries_and_short_months(spark):
    dates = [date(2022, 5, 31), date(2022, 1, 1), None]
    assert evaluate_expression(spark, month_key("x", -3), dates, "date") == [
        "2022-02",
        "2021-10",
        None,
    ]
    periods = [(2021, 3), (2021, 12), (None, 1), (2021, None)]
    keys = evaluate_expression(
        spark, period_key("x.y", "x.m"), periods, "struct<y: int, m: int>"
    )
    assert keys == ["2021-03", "2021-12", None, None]


def test_days_since_rounds_down(strained):
    timestamps = [
        "2023-12-31 00:00:00",
        "2023-12-31 12:00:00",
        "2024-01-01 00:00:00",
        "2024-01-01 00:00:01",
        None,
    ]
    assert evaluate_expression(
        strained, calendar_parts("x", date(2024, 1, 1))["days_since"], timestamps
    ) == [1, 0, 0, -1, None]
