"""Validate numeric values and parse numbers from text."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfworks.functions.binding import let

_DECIMAL = r"^ *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
_INTEGER = r"^ *+[+-]?[0-9]++ *+\z"

# Vietnamese number format: '.' is the thousands separator and ',' is the decimal separator.
_LOCALE_NUMBER_TOKEN = r"-?[0-9][0-9.,]*+"
_LOCALE_GROUPED_NUMBER = r"^-?[0-9]{1,3}(?:\.[0-9]{3})++(?:,[0-9]++)?\z"
_LOCALE_UNGROUPED_NUMBER = r"^-?[0-9]++(?:[.,][0-9]++)?\z"


def is_finite(number: Column) -> Column:
    """Check whether the number is neither NaN nor infinite. Returns null for null input."""
    return F.abs(number) < math.inf


def is_valid_price(number: Column) -> Column:
    """Check whether the number is finite and positive. Returns null for null input."""
    return (number > 0) & (number < math.inf)


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def price_or_null(number: Column) -> Column:
    """Return the number if it is a valid price, otherwise null."""
    return F.when(is_valid_price(number), number)


def integer_or_null(number: Column, data_type: str) -> Column:
    """Cast the number to 'int' or 'bigint', returning null if it is fractional or out of range."""
    return let(
        number, lambda value: F.when(value == F.rint(value), value.try_cast(data_type))
    )


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number. Unlike a cast, returns null for 'NaN', '1f' and '0x1p3'."""
    return F.when(text.rlike(_DECIMAL), finite_or_null(text.try_cast("double")))


def parse_int(text: Column) -> Column:
    """Parse digits with an optional sign as a 32-bit integer, returning null on failure."""
    return F.when(text.rlike(_INTEGER), text.try_cast("int"))


def parse_shop_number(text: Column) -> Column:
    """Parse the first number in a Vietnamese shop label.

    For example, '85.000 đ' is 85000, '4,5' is 4.5 and '-15%' is -15.
    """

    def parse_token(token: Column) -> Column:
        grouped = F.when(
            token.rlike(_LOCALE_GROUPED_NUMBER), F.translate(token, ",.", ".")
        )
        return grouped.when(
            token.rlike(_LOCALE_UNGROUPED_NUMBER), F.translate(token, ",", ".")
        ).cast("double")

    return let(
        let(F.regexp_extract(text, _LOCALE_NUMBER_TOKEN, 0), parse_token),
        finite_or_null,
    )
