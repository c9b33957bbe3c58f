"""Parse a book's publication year, weight and dimensions from free-text shop attributes.

Matching ignores spaces and ASCII case. The result is null unless the entire text matches.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER = r"([0-9]++(?:\.[0-9]++)?)"
_YEAR = r"^(?:[0-9]{1,2}/)?([0-9]{4})\z"
_GRAMS = rf"(?i)^{_NUMBER}(?:gr?)?\z"
_KILOGRAMS = rf"(?i)^{_NUMBER}kg\z"
_SIZE = rf"(?i)^{_NUMBER}[x×]{_NUMBER}(?:[x×]{_NUMBER})?(?:cm)?\z"


def publication_year(text: Column | str) -> Column:
    """Parse the year from text such as '2021' or '03/2021'."""
    return _extract_or_null(_normalize_measurement(text), _YEAR, 1).cast("int")


def weight_in_grams(text: Column | str) -> Column:
    """Parse the weight in grams from text such as '350', '350 gr' or '0,35 kg'."""
    normalized = _normalize_measurement(text)
    # Appending an exponent converts 1.005 kg to exactly 1005 g, whereas multiplying would give
    # 1004.9999999999999.
    from_kilograms = F.concat(_extract_or_null(normalized, _KILOGRAMS, 1), F.lit("e3"))
    return F.coalesce(_extract_or_null(normalized, _GRAMS, 1), from_kilograms).cast(
        "double"
    )


def parse_dimensions_cm(text: Column | str) -> dict[str, Column]:
    """Parse ``height_cm``, ``width_cm`` and ``depth_cm`` from e.g. '20,5 x 14 cm' or '24x16x2'."""
    normalized = _normalize_measurement(text)
    dims = enumerate(("height_cm", "width_cm", "depth_cm"), start=1)
    return {
        dim: _extract_or_null(normalized, _SIZE, group).cast("double")
        for group, dim in dims
    }


def _normalize_measurement(text: Column | str) -> Column:
    """Replace decimal commas with decimal points and remove spaces."""
    return F.translate(text, ", ", ".")


def _extract_or_null(text: Column, pattern: str, group: int) -> Column:
    return F.nullif(F.regexp_extract(text, pattern, group), F.lit(""))
