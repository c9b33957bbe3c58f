"""DuckDB SQL equivalents of the exact staging queries."""

from shelfworks.model import FIELDS
from shelfworks.operators.sql import nan_as_null


def _column_profile_sql(name: str) -> str:
    is_text = FIELDS[name] == "string"
    text, number = (
        (name, "NULL::DOUBLE") if is_text else ("NULL::VARCHAR", f"{name}::DOUBLE")
    )
    return f"""
    SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count({name}) AS null_count,
           count(*) FILTER (isnan({number})) AS nan_count,
           count(*) FILTER (trim({text}, ' ') = '') AS blank_count,
           count(DISTINCT {name}) FILTER (isnan({number}) IS NOT TRUE) AS distinct_count,
           min({number}) FILTER (isfinite({number})) AS min_value,
           max({number}) FILTER (isfinite({number})) AS max_value,
           max(length({text}))::INT AS max_length
    FROM cleaned_data"""


STAGING_PROFILE = " UNION ALL ".join(map(_column_profile_sql, FIELDS))

_COMPARED_COLUMNS = sorted(set(FIELDS) - {"sku"})
_DIFFERING_COLUMNS = ", ".join(
    f"IF(count(DISTINCT [{name}]) > 1, '{name}', NULL)" for name in _COMPARED_COLUMNS
)

SKU_CONFLICTS = f"""
SELECT sku, count(*) AS row_count, min(row_seq) AS first_row_seq, max(row_seq) AS last_row_seq,
       count(DISTINCT row({", ".join(_COMPARED_COLUMNS)})) AS versions,
       concat_ws(',', {_DIFFERING_COLUMNS}) AS differing_columns
FROM {nan_as_null("cleaned_data")} WHERE sku IS NOT NULL GROUP BY sku HAVING count(*) > 1
"""

STAGING_COMPACT = f"""
SELECT min(row_seq) AS row_seq, {", ".join(FIELDS)}, count(*) AS copies
FROM cleaned_data GROUP BY ALL
"""

BOOK_PRICE_HISTORY = """
WITH marked AS (
    SELECT sku, row_seq, gia_moi,
           gia_moi IS DISTINCT FROM lag(gia_moi) OVER (PARTITION BY sku ORDER BY row_seq) AS starts
    FROM cleaned_data WHERE sku IS NOT NULL AND isfinite(gia_moi)),
versioned AS (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY sku ORDER BY row_seq) AS version
    FROM marked)
SELECT sku, version, gia_moi, min(row_seq) AS from_seq,
       lead(min(row_seq)) OVER (PARTITION BY sku ORDER BY version) AS to_seq,
       count(*) AS observations, to_seq IS NULL AS is_current
FROM versioned GROUP BY sku, version, gia_moi
"""


def _most_frequent_join_sql(name: str) -> str:
    is_valid = f"{name} > 0" if name == "so_trang" else f"trim({name}, ' ') <> ''"
    return f"""
    LEFT JOIN (
        SELECT sku, {name} FROM cleaned_data WHERE {is_valid} GROUP BY sku, {name}
        QUALIFY row_number() OVER (PARTITION BY sku ORDER BY count(*) DESC, max(row_seq) DESC) = 1
    ) USING (sku)"""


_MOST_FREQUENT_FIELDS = [
    name
    for name, dtype in list(FIELDS.items())[1:]
    if dtype == "string" or name == "so_trang"
]

BOOK_GOLDEN_RECORD = f"""
SELECT {", ".join(FIELDS)}, crawls, price_row_seq, rating_row_seq
FROM (SELECT sku, count(*) AS crawls FROM cleaned_data WHERE sku IS NOT NULL GROUP BY sku)
LEFT JOIN (
    SELECT sku, gia_moi, gia_cu, giam_gia, row_seq AS price_row_seq
    FROM {nan_as_null("cleaned_data")} WHERE isfinite(gia_cu) AND 0 < gia_moi AND gia_moi <= gia_cu
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY sku)) USING (sku)
LEFT JOIN (
    SELECT sku, rating, review_count, row_seq AS rating_row_seq
    FROM {nan_as_null("cleaned_data")} WHERE rating BETWEEN 0 AND 5 AND review_count >= 0
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY sku)) USING (sku)
{"".join(map(_most_frequent_join_sql, _MOST_FREQUENT_FIELDS))}
"""
