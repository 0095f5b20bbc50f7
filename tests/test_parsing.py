"""Test parsing of raw values. The malformed inputs are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from fleetloom.functions import parsing
from fleetloom.functions.rules import (
    all_failure_reasons,
    first_failure_reason,
    is_false_or_null,
)
from fleetloom.functions.text import is_vin, service_title, tidy
from tests.support import collect_sorted_rows

CASES = {
    tidy: {
        " a ": "a",
        "N/A": None,
        " NaN ": None,
        "  ": None,
        "\ta": "\ta",
        "nil": "nil",
    },
    is_vin: {
        "AB123456": True,
        "AB123456\n": False,
        "AB12345": False,
        "ab123456": False,
        "ÄB123456": False,
    },
    service_title: {
        " oil  change! ": "OIL CHANGE",
        "A.C. - Service": "AC SERVICE",
        "?": "",
    },
    parsing.number: {
        "1.": 1.0,
        "-.5": -0.5,
        "+4.15e1": 41.5,
        "NaN": None,
        "12d": None,
        "1 000": None,
        ".": None,
    },
    parsing.amount: {"12,5": 12.5, "1.005": 1.01, "299.995": 300.0, "1,250.00": None},
    parsing.number_without_unit: {
        "14.5 kmpl": 14.5,
        "-8.5": 8.5,
        "14,5": 145.0,
        "1.2.3": None,
        "n/a": None,
    },
    parsing.epoch_time: {
        "1700000000.75": datetime(2023, 11, 14, 22, 13, 20),
        "-86400": datetime(1969, 12, 31),
        "253402300799": datetime(9999, 12, 31, 23, 59, 59),
        "253402300800": None,
        "9" * 30: None,
        "1e9": None,
    },
    parsing.leading_day: {
        "2024-02-29 11:00": date(2024, 2, 29),
        "2023-02-29": None,
        "2024-2-9": None,
    },
    parsing.reading_time: {
        " 2026-01-31 ": datetime(2026, 1, 31),
        "2026-01-31T00:10:00+05:30": datetime(2026, 1, 30, 18, 40),
        "2026-01-31 10:00:00.000001Z": datetime(2026, 1, 31, 10, 0, 0, 1),
        "2026-01-31 10:00:00.0000001": None,
        "2026-01-31 24:00:00": None,
        "2026-01-31 10:00": None,
        "0000-01-01": None,
    },
    parsing.fuel_time: {
        "2024-05-01": datetime(2024, 5, 1, 7),
        "2024-05-01T10:00:00+05:30": datetime(2024, 5, 1, 10),
        "1714557600": datetime(2024, 5, 1, 10),
        "1714557600250": datetime(2024, 5, 1, 10, 0, 0, 250_000),
        "171455760025": None,
        "2024-05-01 10:00:00.250": None,
    },
}


@pytest.mark.parametrize("read", CASES, ids=lambda parser: parser.__name__)
def test_parsers_return_expected_values(spark, read):
    expected = CASES[read] | {None: None}
    input_df = spark.createDataFrame([(text,) for text in expected], "text string")
    assert (
        dict(collect_sorted_rows(input_df.select("text", read(F.col("text")))))
        == expected
    )


def test_null_condition_fails_rule_only_with_is_false_or_null(spark):
    input_df = spark.createDataFrame([(None,), (-1,), (5,), (20,)], "value int")
    value_col = F.col("value")
    rules = {
        "not positive": is_false_or_null(value_col > 0),
        "not small": F.abs(value_col) > 9,
        "odd": value_col % 2 != 0,
    }
    result_df = input_df.select(
        "value",
        all_failure_reasons(rules).alias("all"),
        first_failure_reason(rules).alias("first"),
    )
    assert {value: reasons for value, *reasons in collect_sorted_rows(result_df)} == {
        None: ["not positive", "not positive"],
        -1: ["not positive | odd", "not positive"],
        5: ["odd", "odd"],
        20: ["not small", "not small"],
    }
