"""String length, normalization and comparison key functions."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spark SQL has no Unicode normalization function, but it bundles ICU for collation support.
_NORMALIZER = "com.ibm.icu.text.Normalizer"

_DIGEST_LENGTH = 64


def utf16_length(text: Column | str) -> Column:
    """Count UTF-16 code units, as the warehouse does. Code points above U+FFFF count as two."""
    return F.shiftright(F.octet_length(F.encode(text, "UTF-16LE")), 1)


def is_blank(text: Column | str) -> Column:
    """Check whether the text is empty or contains only spaces. Returns null for null input."""
    return F.trim(text) == ""


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)


def collated_key(text: Column) -> Column:
    """Normalize a key to match a database collation that ignores ASCII case and trailing spaces."""
    return ascii_lower(F.rtrim(text))


def unicode_key(text: Column) -> Column:
    """Normalize a key to match a database collation that ignores Unicode case and trailing spaces.

    The key remains accent-sensitive.
    """
    return F.lower(F.rtrim(text))


def short_form(text: Column) -> Column:
    """Return a comparison key that is cheap to shuffle by hashing long texts with SHA-256."""
    return F.when(F.octet_length(text) < _DIGEST_LENGTH, text).otherwise(
        F.sha2(text, 256)
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse consecutive Unicode whitespace into a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"\p{IsWhite_Space}+", " "))


def normal_name(text: Column) -> Column:
    """Normalize a name's case, whitespace and Unicode form (NFC), preserving accents."""
    return normalize_whitespace(F.lower(_normalize_unicode(text, "compose")))


def unaccented_name(text: Column) -> Column:
    """Normalize a name's case, whitespace and Unicode form, strip accents and map 'đ' to 'd'."""
    unaccented = F.regexp_replace(_normalize_unicode(text, "decompose"), r"\p{Mn}", "")
    return normalize_whitespace(F.replace(F.lower(unaccented), F.lit("đ"), F.lit("d")))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase sequences of letters, marks and digits, preserving order."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{M}\p{Nd}]++"), 0)


def listed_names(text: Column | str) -> Column:
    """Split a comma- or semicolon-separated list into trimmed, non-empty names."""
    return F.array_remove(
        F.transform(F.split(text, "[,;]"), lambda name: F.trim(name)), ""
    )


def _normalize_unicode(text: Column, method: str) -> Column:
    normalized = F.reflect(F.lit(_NORMALIZER), F.lit(method), text, F.lit(False))
    return F.when(text.isNotNull(), normalized)
