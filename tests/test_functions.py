"""Test column expressions against hand-computed results. The malformed values are synthetic."""

from datetime import date

import pytest
from pyspark.sql.functions import col, lit, struct

from tallyweek.functions import affiliates, dates, file_names, numbers, text
from tests.awkward_data import cohort_file_name

ALL_NULLS = (None, None, None)


@pytest.fixture
def check(spark):
    def assert_cases(column_fn, cases: dict, data_type: str = "string"):
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {data_type}"
        )
        assert (
            dict(input_df.select("value", column_fn(col("value"))).collect()) == cases
        )

    return assert_cases


def test_report_day_parses_only_valid_iso_dates(check):
    valid_cases = dict.fromkeys(
        ["2024-02-29", "2024-02-29 23:59:59", "2024-02-29T1"], date(2024, 2, 29)
    )
    invalid_cases = dict.fromkeys(
        [
            "2023-02-29",
            "2024-2-9",
            "2024-02-9 ",
            " 2024-02-09",
            "0000-01-01",
            "2024",
            "",
            None,
        ]
    )
    check(dates.report_day, valid_cases | invalid_cases)


def test_iso_weeks_span_year_boundary(check):
    cases = {
        date(2024, 12, 29): (52, date(2024, 12, 23), date(2024, 12, 29)),
        date(2024, 12, 31): (1, date(2024, 12, 30), date(2025, 1, 5)),
        date(2021, 1, 3): (53, date(2020, 12, 28), date(2021, 1, 3)),
        None: ALL_NULLS,
    }
    check(lambda day: struct(*dates.iso_week_columns(day)), cases, "date")


def test_anchored_weeks_start_with_a_partial_week(check):
    cases = {
        date(2024, 7, 28): ALL_NULLS,
        date(2024, 8, 1): (1, date(2024, 7, 29), date(2024, 8, 1)),
        date(2024, 8, 2): (2, date(2024, 8, 2), date(2024, 8, 8)),
        date(2024, 8, 8): (2, date(2024, 8, 2), date(2024, 8, 8)),
        date(2024, 8, 9): (3, date(2024, 8, 9), date(2024, 8, 15)),
    }
    check(
        lambda day: struct(*dates.anchored_week_columns(day, date(2024, 7, 29), 4)),
        cases,
        "date",
    )


def test_parses_numbered_file_names(check):
    cases = {
        "W1_July1_July7.csv": (1, date(2024, 7, 1), date(2024, 7, 7)),
        "W053_dec30_JANUARY05.csv": (53, date(2024, 12, 30), date(2025, 1, 5)),
        "W9_Feb23_Feb29.csv": (9, date(2024, 2, 23), date(2024, 2, 29)),
        **dict.fromkeys(
            [
                "W9_Mar1_Feb29.csv",
                "W9_Feb30_Mar7.csv",
                "W1_Jul1_Jul7.CSV",
                "Jul1_Jul7.csv",
            ],
            ALL_NULLS,
        ),
    }
    check(lambda name: file_names.parse_numbered_period(name, 2024), cases)


def test_parses_short_file_names(check):
    cases = {
        "Jul1_jul7.csv": (27, date(2025, 7, 1), date(2025, 7, 7)),
        "July1_July7.csv": ALL_NULLS,
        "Feb29_Mar6.csv": ALL_NULLS,
    }
    check(lambda name: file_names.parse_short_period(name, 2025), cases)


def test_parses_cohort_file_names(check):
    week = (date(2024, 7, 1), date(2024, 7, 7))
    cases = {
        cohort_file_name("AllCustomers", *week): (True, *week),
        cohort_file_name("allcustomers", *week): (False, *week),
        "Copy of " + cohort_file_name("AllCustomers", *week): (False, None, None),
    }
    check(file_names.cohort_period, cases)


def test_extracts_affiliate_id_from_tier(check):
    check(
        affiliates.id_from_tier,
        {
            "123_ab": "123",
            "123x": "123",
            "007": "007",
            "_123": None,
            " 1": None,
            None: None,
        },
    )


def test_extracts_affiliate_id_from_json(check):
    valid_cases = {
        '{"medium": "42"}': "42",
        '{"a": "b", "medium":"42", "c": ""}': "42",
        '{"medium": 42}': "42",
        '{"medium": "true"}': "true",
        '{"medium": "a\\"b"}': 'a"b',
        '{"x": {"medium": "1"}, "medium": "2"}': "2",
        '{"medium": "1", "medium": "2"}': "2",
        '{"medium": 123456789012345678901234}': "123456789012345678901234",
    }
    json_without_id = [
        '{"medium": 42.0}',
        '{"medium": true}',
        '{"medium": ""}',
        '{"x": {"medium": "1"}}',
        '{"Medium": "1"}',
        "{}",
    ]
    malformed_json = [
        '{"medium": "1"',
        '{"medium": "1",}',
        '{"medium": "1"}x',
        '{"medium": "1"},{}',
        "{'medium': '1'}",
        "",
        None,
    ]
    check(
        affiliates.id_from_platform,
        valid_cases | dict.fromkeys(json_without_id + malformed_json),
    )


def test_strips_id_tags_from_names(check):
    check(
        affiliates.without_id_tags,
        {" Acme\t(1) (22) Ltd": " Acme Ltd", "Acme (x1)": "Acme (x1)", None: None},
    )
    check(affiliates.trading_name, {" Acme (1) ": "Acme", "(1)": ""})


def test_pct_change_divides_by_absolute_previous_value(check):
    check(
        lambda previous: numbers.pct_change(lit(10), previous),
        {5: 100.0, -10: 200.0, 0: None, None: None},
        "int",
    )


def test_message_formatting_helpers(check):
    check(text.money, {1234.5: "$1,234.50", -3.0: "-$3.00", None: None}, "double")
    check(
        text.movement,
        {4.26: "up 4.3%", -0.3: "down 0.3%", 0.0: "unchanged", None: None},
        "double",
    )
    check(text.ascii_lower, {"ÉCLAIR": "Éclair"})
    check(
        lambda name: text.short_label(name, 2),
        {"a\nb": "a b", "a b ": "a b ", "a b c d": "a b ..."},
    )
    check(
        lambda _: text.join_non_null("; ", lit("a"), text.format_template("<{value}>")),
        {"b": "a; <b>", None: "a"},
    )
