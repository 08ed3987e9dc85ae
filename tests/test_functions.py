"""Unit tests for column functions. The malformed values are synthetic."""

import csv
import re
from datetime import date
from decimal import Decimal
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from provender.functions import amounts, dates, parsing, statistics, text
from provender.sources.schemas import AMOUNT, BIGINT, DATE, INT
from tests.support import settings


@pytest.fixture
def evaluate(spark):
    def apply(function, values, data_type="string"):
        df = spark.createDataFrame([(value,) for value in values], f"value {data_type}")
        return dict(df.select("value", function(F.col("value"))).collect())

    return apply


def test_strip_removes_only_leading_and_trailing_whitespace(evaluate):
    cases = {
        "\t\N{NO-BREAK SPACE} a  b\N{IDEOGRAPHIC SPACE}\r\n": "a  b",
        "\N{ZERO WIDTH SPACE}a": "\N{ZERO WIDTH SPACE}a",
        " \N{EM SPACE}": "",
        "雪": "雪",
        "": "",
        None: None,
    }
    assert evaluate(text.strip, cases) == cases


def test_comparable_name_normalizes_case_and_whitespace_but_keeps_accents(evaluate):
    cases = {" VIÑA \t\N{NO-BREAK SPACE}Alta, Inc ": "viña alta, inc", " ": None}
    assert evaluate(text.comparable_name, cases) == cases


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        (
            AMOUNT,
            {
                "+5": Decimal(5),
                " 5\n": Decimal(5),
                "-0.00005": Decimal("-0.0001"),
                "1.23454999": Decimal("1.2345"),
                "4e0": Decimal(4),
                ".5": Decimal("0.5"),
                "5.": Decimal(5),
                "-.5e1": Decimal(-5),
                "12.5E-1": Decimal("1.25"),
                "99999999999999.9999": Decimal("99999999999999.9999"),
                "0e999": Decimal(0),
                "1e-999999999": Decimal(0),
                "0" * 60 + "7": Decimal(7),
            },
            [
                "$5",
                "1,200",
                "inf",
                "NaN",
                ".",
                "5.5.",
                "5d",
                "1e",
                "٥",
                "5\n6",
                "1e14",
                "1e999999999",
            ],
        ),
        (
            BIGINT,
            {
                "0012": 12,
                "12.0": 12,
                "1.2e1": 12,
                "1200e-2": 12,
                "-0.0": 0,
                f"{2**63 - 1}.0": 2**63 - 1,
            },
            ["12.5", "#12", "1e-30", "12." + "0" * 30 + "1", str(2**63), "1e19", ""],
        ),
        (INT, {"2147483647": 2**31 - 1}, ["2147483648", "2147483648.0"]),
        (
            DATE,
            {
                "2024-02-29": date(2024, 2, 29),
                "1/5/2025": date(2025, 1, 5),
                "01/31/2025": date(2025, 1, 31),
            },
            [
                "2025-02-30",
                "2/30/2025",
                "13/1/2025",
                "2025-1-5",
                "1/5/25",
                "2025-01-05 10:00",
                "0000-01-01",
            ],
        ),
    ],
)
def test_values_are_parsed_strictly(evaluate, data_type, readable, unreadable):
    cases = {**readable, **dict.fromkeys(unreadable), None: None}
    assert evaluate(lambda value: parsing.parse_as(value, data_type), cases) == cases


def test_split_fields_matches_csv_module_and_rejects_malformed_lines(evaluate):
    well_formed = re.compile(r'("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*')
    lines = [
        "".join(chars) for length in range(8) for chars in product('a,"', repeat=length)
    ]
    expected = {
        line: next(csv.reader([line])) if line and well_formed.fullmatch(line) else None
        for line in lines
    }
    fields = evaluate(
        lambda line: F.transform(parsing.split_fields(line), parsing.unquote), lines
    )
    assert fields == expected


def test_split_fields_does_not_truncate_long_lines(evaluate):
    content = 'a,"b" ' * 50_000
    line = '"' + content.replace('"', '""') + '"' + ",1" * 20_000
    fields = evaluate(
        lambda value: F.transform(parsing.split_fields(value), parsing.unquote), [line]
    )
    assert fields[line] == [content] + ["1"] * 20_000


def test_cents_rounds_half_away_from_zero_despite_float_error(evaluate):
    cases = {1.005: 1.01, -2.675: -2.68, 1.0049999999999997: 1.01, 1.0049999: 1.0}
    assert evaluate(amounts.cents, cases, "double") == cases


def test_equivalent_fractions_give_equal_ratios(spark):
    pairs = [
        (Decimal(n), Decimal(d))
        for n, d in [("0.3", "0.375"), ("0.56", "0.7"), ("8", "10")]
    ]
    df = spark.createDataFrame(pairs, "n decimal(38,4), d decimal(38,4)")
    assert {row[0] for row in df.select(amounts.ratio("n", "d")).collect()} == {0.8}


def test_only_signed_percent_accepts_negative_denominator(evaluate):
    assert evaluate(
        lambda base: amounts.percent(F.lit(1), base), [4, 0, -4], "int"
    ) == {
        4: 25.0,
        0: None,
        -4: None,
    }
    assert evaluate(
        lambda base: amounts.signed_percent(F.lit(1), base), [0, -4], "int"
    ) == {
        0: None,
        -4: -25.0,
    }


@pytest.mark.parametrize("zone", ["Pacific/Kiritimati", "America/Los_Angeles"])
def test_calendar_periods_are_independent_of_session_time_zone(spark, evaluate, zone):
    sunday = date(2024, 3, 31)
    monday = date(2024, 4, 1)
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        weeks = evaluate(dates.week_start, [sunday, monday], "date")
        months = evaluate(dates.month_label, [sunday, monday], "date")
    assert weeks == {sunday: date(2024, 3, 25), monday: monday}
    assert months == {sunday: "2024-03", monday: "2024-04"}


def test_covariance_treats_missing_periods_as_zero(spark):
    df = spark.createDataFrame(
        [(3.0, 1.0), (5.0, 9.0), (1e3, -2.0)], "x double, y double"
    )
    dense = np.array([[3, 5, 1e3, 0, 0], [1, 9, -2, 0, 0]])
    actual = df.agg(statistics.zero_filled_covariance("x", "y", F.lit(5))).first()[0]
    assert actual == pytest.approx(np.cov(dense, bias=True)[0, 1])
