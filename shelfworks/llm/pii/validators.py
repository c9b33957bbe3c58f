"""Validators that filter out false positives among pattern-matched PII candidates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_digits(value: Column) -> Column:
    """Strip all characters except ASCII digits."""
    return F.regexp_replace(value, "[^0-9]", "")


def is_card_number(value: Column) -> Column:
    """Check that the value has 12 to 19 digits and a valid Luhn checksum."""
    digits = extract_digits(value)
    return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)


def is_iban(value: Column) -> Column:
    """Check that the value has a valid IBAN length and ISO 13616 mod-97 checksum."""
    compact = F.replace(value, F.lit(" "))
    rotated = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    char_values = F.transform(
        F.split(rotated, ""), lambda char: F.conv(char, 36, 10).cast("int")
    )
    remainder = F.aggregate(
        char_values,
        F.lit(0),
        lambda acc, n: (acc * F.when(n < 10, 10).otherwise(100) + n) % 97,
    )
    return F.length(compact).between(15, 34) & (remainder == 1)


def is_phone_number(value: Column) -> Column:
    """Check that the value has 9 to 15 digits, the length of a full phone number."""
    return F.length(extract_digits(value)).between(9, 15)


def is_ipv4(value: Column) -> Column:
    """Check that every dot-separated octet is an integer no greater than 255."""
    octets = F.split(value, r"\.")
    return F.forall(
        octets, lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False))
    )


def is_ipv6(value: Column) -> Column:
    """Check that an IPv6 candidate has eight groups, or three to seven with a single ``::``."""
    n_groups = F.regexp_count(value, F.lit("[^:]+"))
    n_gaps = F.regexp_count(value, F.lit("::"))
    invalid_colon = value.rlike(":::|^:[^:]|[^:]:$")
    return ~invalid_colon & (
        (n_gaps == 0) & (n_groups == 8) | (n_gaps == 1) & n_groups.between(3, 7)
    )


def is_social_security_number(value: Column) -> Column:
    """Check that ``AAA-GG-SSSS`` has no area, group or serial number that is never issued."""
    return ~value.rlike("^(000|666|9)|-00-|0000$")
