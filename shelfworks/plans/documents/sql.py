"""DuckDB SQL equivalents of the document queries."""

from shelfworks.model import FIELDS, STAGING, MAX_TEXT_LENGTH
from shelfworks.operators.sql import (
    ascii_lower,
    too_long,
    cast_text,
    with_fields,
    with_members,
)

_TYPED_DOCUMENTS = with_fields("book_documents", "doc_json")

CONFORM_STAGING = f"""
SELECT doc_id, {", ".join(FIELDS)}, NOT {too_long(STAGING, in_code_points=True)} AS fits
FROM {_TYPED_DOCUMENTS}
"""


def _shop_number_sql(name: str) -> str:
    token = f"regexp_extract({name}_text, '-?[0-9][0-9.,]*')"
    normalized = rf"""CASE
        WHEN json_type({name}_json) <> 'VARCHAR' THEN {name}_text
        WHEN regexp_full_match({token}, '-?[0-9]{{1,3}}(\.[0-9]{{3}})+(,[0-9]+)?')
            THEN replace(replace({token}, '.', ''), ',', '.')
        WHEN regexp_full_match({token}, '-?[0-9]+([.,][0-9]+)?') THEN replace({token}, ',', '.')
    END"""
    return f"{cast_text(normalized, 'double')} AS {name}"


_SHOP_NUMBERS = ", ".join(
    map(_shop_number_sql, (*STAGING.of_type("double"), "review_count"))
)

CONFORM_SHOP_NUMBERS = f"""
SELECT * REPLACE (
    IF(review_count = round(review_count), TRY_CAST(review_count AS INT), NULL) AS review_count)
FROM (SELECT doc_id, sku, {_SHOP_NUMBERS} FROM {_TYPED_DOCUMENTS})
"""


def _column_report_sql(name: str) -> str:
    cast_failed = f"({name}_text IS NOT NULL AND {name} IS NULL)"
    is_too_long = (
        f"(length({name}) > {MAX_TEXT_LENGTH})"
        if name in STAGING.bounded_text
        else "false"
    )
    return f"""
    SELECT '{name}' AS column_name, count(*) FILTER ({name}_text IS NULL) AS missing,
           count(*) FILTER ({cast_failed}) AS unreadable, count(*) FILTER ({is_too_long}) AS too_long,
           count({name}) FILTER (NOT {is_too_long}) AS valid,
           min(doc_id) FILTER ({cast_failed} OR {is_too_long}) AS example_doc_id
    FROM typed"""


CONFORM_FIELD_REPORT = f"""
WITH typed AS MATERIALIZED {_TYPED_DOCUMENTS}
{" UNION ALL ".join(map(_column_report_sql, FIELDS))}
"""

DOCUMENT_FIELD_INVENTORY = f"""
WITH named AS (
    SELECT doc_id, names, members, unnest(list_distinct(names)) AS member_name
    FROM {with_members("book_documents", "doc_json")}),
valued AS (
    SELECT doc_id, member_name, members[list_position(names, member_name)] AS held FROM named)
SELECT member_name,
       CASE json_type(held)
           WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'VARCHAR' THEN 'string'
           WHEN 'ARRAY' THEN 'array'
           WHEN 'OBJECT' THEN IF(len(json_keys(held)) = 1 AND json_keys(held)[1] LIKE '$%',
                                 'wrapper', 'object')
           ELSE 'number' END AS value_kind,
       count(*) AS documents, min(doc_id) AS first_doc_id,
       IF({ascii_lower("member_name")} IN {tuple(FIELDS)}, {ascii_lower("member_name")}, NULL)
           AS staging_column
FROM valued GROUP BY ALL
"""
