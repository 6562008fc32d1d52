import math
from datetime import date

import pytest

from donorkeep.functions.cells import parse_date, parse_number, tidy_text
from donorkeep.functions.literals import (
    date_literal,
    double_literal,
    string_array_literal,
)
from donorkeep.functions.numbers import (
    chi_square_tail,
    format_percent,
    predicted_class,
    valid_probability,
)
from tests.support import make_dataframe


def evaluate(spark, expression: str, values, sql_type: str) -> list:
    return [
        row[0]
        for row in make_dataframe(spark, [(v,) for v in values], f"x {sql_type}")
        .selectExpr(expression)
        .collect()
    ]


def assert_evaluates_to(
    spark, expression: str, cases: dict, sql_type: str = "string"
) -> None:
    assert dict(zip(cases, evaluate(spark, expression, cases, sql_type))) == cases


# The malformed values below are synthetic test data.
def test_tidy_text_normalizes_whitespace_and_preserves_case_and_nulls(spark):
    cases = {
        "\tWhole \u00a0 Blood\u3000": "Whole Blood",
        "camp": "camp",
        " \r\n": "",
        None: None,
        "\u200b": "\u200b",
    }
    assert_evaluates_to(spark, tidy_text("x"), cases)


def test_parse_date_accepts_only_valid_dates(spark):
    valid = [
        "2024-02-29",
        "\u00a02024-02-29\n",
        "2024-02-29 10:00:00",
        "2024-02-29T23:59:59",
    ]
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024",
        "0000-01-01",
        "2024-02-29 24:00:00",
        "2024-02-29 10:00",
        "x",
        "",
        None,
    ]
    assert_evaluates_to(
        spark,
        parse_date("x"),
        dict.fromkeys(valid, date(2024, 2, 29)) | dict.fromkeys(invalid),
    )


def test_parse_number_accepts_only_finite_decimals(spark):
    valid = {
        "25.5": 25.5,
        " -1 ": -1.0,
        "1e0": 1.0,
        "+.5": 0.5,
        "2.": 2.0,
        "\u30001E-2": 0.01,
    }
    invalid = [
        "NaN",
        "inf",
        "1e999",
        "-1e999",
        "1,5",
        "1d",
        "0x10",
        "1 bag",
        ".",
        "",
        None,
    ]
    assert_evaluates_to(spark, parse_number("x"), valid | dict.fromkeys(invalid))


def test_parsers_accept_already_typed_columns(spark):
    assert_evaluates_to(
        spark, parse_number("x"), {1e21: 1e21, 2.5: 2.5, math.inf: None}, "double"
    )
    assert_evaluates_to(
        spark, parse_date("x"), {date(999, 1, 2): date(999, 1, 2)}, "date"
    )


def test_format_percent_rounds_half_to_even(spark):
    cases = {
        0.0625: "6.2%",
        0.0735: "7.4%",
        0.0725: "7.2%",
        0.07: "7.0%",
        0.0: "0.0%",
        1.0: "100.0%",
        None: None,
    }
    assert_evaluates_to(spark, format_percent("x"), cases, "double")


def test_probability_validation_and_class_threshold(spark):
    assert_evaluates_to(
        spark,
        valid_probability("x"),
        {0.0: 0.0, 1.0: 1.0, -1.0: None, math.nan: None},
        "double",
    )
    assert_evaluates_to(
        spark, predicted_class("x"), {0.5: 0, 0.5000001: 1, None: None}, "double"
    )


def test_chi_square_tail_preserves_precision_for_large_statistics(spark):
    statistics = [0.0, 1e-9, 0.5, 49 / 12, 7.999, 8.0, 30.0, 400.0, 1360.0]
    expected = [math.erfc(math.sqrt(statistic / 2)) for statistic in statistics]
    assert evaluate(spark, chi_square_tail("x"), statistics, "double") == pytest.approx(
        expected, rel=1e-12, abs=0
    )
    assert evaluate(spark, chi_square_tail("x"), [1400.0, 1e9, None], "double") == [
        0.0,
        0.0,
        None,
    ]


def test_literals_round_trip_through_sql_parser(spark):
    strings = [
        "it's",
        "${spark.app.name}",
        "back\\",
        "\\'",
        '"',
        "\U0001fa78\n",
        "-- /*",
    ]
    literals = [
        string_array_literal(strings),
        double_literal(0.1 + 0.2),
        date_literal(date(7, 1, 2)),
        date_literal(None),
    ]
    assert tuple(spark.sql(f"select {', '.join(literals)}").first()) == (
        strings,
        0.1 + 0.2,
        date(7, 1, 2),
        None,
    )
