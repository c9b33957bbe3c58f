"""Tests for parsing numbers and measurements and for normalizing text for comparison."""

import unicodedata

import pytest
from pyspark.sql import functions as F

from shelfworks.functions import attributes, numbers, text
from tests.support import evaluate_column_function

DECOMPOSED = unicodedata.normalize("NFD", "Nguyễn Đức")


def sides(column):
    return F.array(*attributes.parse_dimensions_cm(column).values())


CASES = {
    numbers.parse_double: {
        **{" -1.5 ": -1.5, "85.000": 85, "+.5": 0.5, "5.": 5, "1E3": 1000},
        **dict.fromkeys(
            ["NaN", "Infinity", "1e999", "1f", "0x1p3", "1,5", "", "\t1", "1\n", "١"]
        ),
    },
    numbers.parse_int: {
        **{" +12 ": 12, "-2147483648": -(2**31), "007": 7},
        **dict.fromkeys(["2147483648", "12.0", "1e3", "1 2", ""]),
    },
    numbers.parse_shop_number: {
        **{
            "85.000 đ": 85_000,
            "1.234.567,5": 1_234_567.5,
            "4,5": 4.5,
            "4.5": 4.5,
            "-15%": -15,
        },
        **{"- 15": 15, "1234.567": 1234.567, "1,234": 1.234, "3 trên 5": 3},
        **dict.fromkeys(["1.23.4", "12.", "1,2,3", "liên hệ", "9" * 400]),
    },
    attributes.publication_year: {
        **{"2021": 2021, "3/2021": 2021, " 03 / 20 21": 2021},
        **dict.fromkeys(["21", "103/2021", "2021\n", "năm 2021"]),
    },
    attributes.weight_in_grams: {
        **{"350": 350, "350 GR": 350, "2,5g": 2.5, "1.005 kg": 1005},
        **dict.fromkeys([".5", "5.", "3 lb", "kg"]),
    },
    sides: {
        "20,5 x 14 cm": [20.5, 14, None],
        "24X16×2": [24, 16, 2],
        "1x2x3x4": [None] * 3,
    },
    text.utf16_length: {"": 0, "ế ": 2, "📕": 2, None: None},
    text.collated_key: {" A1  ": " a1", "ĐA\t": "Đa\t", None: None},
    text.normal_name: {
        DECOMPOSED: "nguyễn đức",
        "\u00a0LÊ \t\u2003An ": "lê an",
        None: None,
    },
    text.unaccented_name: {
        DECOMPOSED: "nguyen duc",
        "NGUYỄN  ĐỨC": "nguyen duc",
        None: None,
    },
    text.words: {"Tập 2: Gió-Mùa_(gió)": ["tập", "2", "gió", "mùa", "gió"], "?!": []},
    text.listed_names: {" A, B;;C ,": ["A", "B", "C"], " ": [], None: None},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_scalar_function_returns_expected_values(spark, function):
    expected = CASES[function]
    assert (
        dict(zip(expected, evaluate_column_function(spark, function, expected)))
        == expected
    )


def test_short_form_maps_distinct_inputs_to_distinct_keys(spark):
    long_text = "x" * 10_000
    (digest,) = evaluate_column_function(spark, text.short_form, [long_text])
    keys = evaluate_column_function(
        spark, text.short_form, ["", "x", long_text, long_text + "y", digest]
    )
    assert len(set(keys)) == 5
    assert max(map(len, keys)) == 64
