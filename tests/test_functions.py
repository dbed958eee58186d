"""Tests for column expressions that handle type parsing, money, names and JSON. Malformed inputs are synthetic."""

import math
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import DayTimeIntervalType

from tallylake.functions import text
from tallylake.functions.dates import epoch_micros, seconds_between
from tallylake.functions.json_text import parse_json_object
from tallylake.functions.money import cents
from tallylake.functions.values import (
    AMOUNT_TYPE,
    DATE,
    TIMESTAMP_TYPE,
    LONG_TYPE,
    day_first_date,
    cast_from_text,
)
from tests.support import make_df, make_session


def assert_maps(spark, column_fn, expected: dict, input_type: str = "string") -> None:
    df = make_df(spark, f"given {input_type}", [(value,) for value in expected])
    assert dict(df.select("given", column_fn("given")).collect()) == expected


VALID_PARSE_CASES = {
    LONG_TYPE: {" 12 ": 12, "+7": 7, "-007": -7, str(2**63 - 1): 2**63 - 1},
    AMOUNT_TYPE: {
        "1": Decimal("1.00"),
        "-0.005": Decimal("-0.01"),
        "99999999.994": Decimal("99999999.99"),
    },
    DATE: {"2024-02-29": date(2024, 2, 29), " 1500-01-01": date(1500, 1, 1)},
    TIMESTAMP_TYPE: {"2025-03-09 02:30:00.5": datetime(2025, 3, 9, 2, 30, 0, 500000)},
}
INVALID_PARSE_INPUTS = {
    LONG_TYPE: ["12.7", "1e3", "\t1", "1\n", "١٢", str(2**63)],
    AMOUNT_TYPE: [".5", "5.", "1,5", "NaN", "99999999.995"],
    DATE: ["2023-02-29", "2024-1-5", "2024", "2024-01-05 00:00:00"],
    TIMESTAMP_TYPE: [
        "2025-03-09",
        "2025-03-09T02:30:00",
        "2025-03-09 24:00:00",
        "2025-03-09 02:30:00.1234567",
    ],
}


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    "data_type", VALID_PARSE_CASES, ids=lambda data_type: data_type.simpleString()
)
def test_cast_from_text_is_strict_regardless_of_session_config(spark, data_type, ansi):
    session = make_session(
        spark,
        {
            "spark.sql.ansi.enabled": ansi,
            "spark.sql.session.timeZone": "America/New_York",
        },
    )
    invalid_cases = dict.fromkeys(
        [*INVALID_PARSE_INPUTS[data_type], None, "", "None", "NaT"]
    )
    assert_maps(
        session,
        lambda column: cast_from_text(column, data_type),
        VALID_PARSE_CASES[data_type] | invalid_cases,
    )


def test_cast_from_text_rejects_unsupported_type(spark):
    with pytest.raises(TypeError, match="interval"):
        cast_from_text("given", DayTimeIntervalType())


def test_statement_dates_must_be_day_first_and_zero_padded(spark):
    invalid_cases = dict.fromkeys(
        ["31/02/2024", "1/2/2024", "2024-02-01", "01/02/2024 ", "01/02/0000", None]
    )
    assert_maps(
        spark, day_first_date, {"01/02/2024": date(2024, 2, 1), **invalid_cases}
    )


def test_cents_rounds_half_away_from_zero(spark):
    rng = Random(0)
    amounts = [
        0.125,
        -0.125,
        0.0049999999999999994,
        *(round(rng.uniform(-50, 50), 3) for _ in range(2000)),
    ]
    expected = {
        amount: int(Decimal(amount * 100).quantize(1, ROUND_HALF_UP))
        for amount in amounts
    }
    assert_maps(spark, cents, expected, "double")


def test_cents_returns_null_for_invalid_amounts(spark):
    amounts_df = make_df(
        spark, "amount double", [(None,), (math.nan,), (math.inf,), (-1e8,), (1e300,)]
    )
    assert amounts_df.filter(F.isnotnull(cents("amount"))).isEmpty()


def test_counterparty_name_ends_at_hyphen_or_digit(spark):
    expected = {
        "Valor enviado - Ana Lima - Banco 1": "Ana Lima ",
        "Saque - 24h - Loja 7": "Loja ",
        "Compra - Lima-Souza": "Lima",
        "Tarifa": "",
        None: None,
    }
    assert_maps(spark, text.other_party, expected)


def test_extracts_merchant_before_first_separator(spark):
    assert_maps(
        spark,
        text.merchant,
        {"Uber - 1/3 - x": "Uber", "A-B\nC ": "A-B\nC ", " - x": "", None: None},
    )


def test_parses_due_date_after_seven_character_prefix(spark):
    expected = {
        "Fatura_2024-05-12 (1).csv": date(2024, 5, 12),
        "Fat_2024-05-12.csv": None,
        "Fatura_2024-05": None,
    }
    assert_maps(spark, text.due_date, expected)


def test_parse_json_object_requires_single_complete_object(spark):
    valid_cases = dict.fromkeys(['{"a": "1"}', ' {\n"b": [{}]}\n', "{}"], True)
    invalid_cases = dict.fromkeys(
        ["", '{"a": "1"', '{"a": "1"} x', "{}{}", "{},{}", "[{}]", "null", "{'a': 1}"],
        False,
    )
    assert_maps(
        spark,
        lambda column: F.isnotnull(parse_json_object(column, "a: string")),
        valid_cases | invalid_cases,
    )


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    session = make_session(spark, {"spark.sql.session.timeZone": "America/New_York"})
    dst_spanning_row = datetime(2025, 3, 9), datetime(2025, 3, 9, 4, 0, 0, 1)
    timestamps_df = make_df(
        session, "a timestamp_ntz, b timestamp_ntz", [dst_spanning_row]
    )
    assert tuple(
        timestamps_df.select(seconds_between("a", "b"), epoch_micros("b")).first()
    ) == (
        Decimal("14400.000001"),
        1_741_492_800_000_001,
    )
