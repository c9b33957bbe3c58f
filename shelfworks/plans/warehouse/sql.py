"""DuckDB SQL equivalents of the warehouse queries."""

from shelfworks.model import (
    BOOK_DIMENSIONS,
    BOOK_FIELDS,
    BOOKS,
    CATEGORY,
    DIMENSIONS,
    FIELDS,
    PUBLISHER,
    STAGING,
    SUPPLIER,
    WAREHOUSE,
)
from shelfworks.operators.sql import (
    STORED_MEMBERS,
    distinct_members,
    nan_as_null,
    normalize_name,
    too_long,
    cast_text,
)


def accepted_rows(staging: str) -> str:
    """Build a subquery for staging rows within the length limits, with NaN converted to null."""
    return f"(SELECT * FROM {nan_as_null(staging)} WHERE NOT {too_long(STAGING)})"


def with_ids(staging: str, members: str) -> str:
    """Build a subquery that adds each dimension's lowest matching member ID to the staging rows."""
    id_columns = ", ".join(f"ids_{dim.name}.id AS {dim.link}" for dim in DIMENSIONS)
    joins = " ".join(
        f"""LEFT JOIN (SELECT member_name, min(member_id) AS id FROM {members}
                       WHERE dimension = '{dim.name}' GROUP BY member_name) ids_{dim.name}
            ON ids_{dim.name}.member_name IS NOT DISTINCT FROM s.{dim.source}"""
        for dim in DIMENSIONS
    )
    return f"(SELECT s.*, {id_columns} FROM {staging} s {joins})"


def first_load_ctes(staging: str) -> str:
    """Build the ``books`` and ``pairs`` CTEs for an initial load into an empty warehouse."""
    return f"""
    accepted AS MATERIALIZED {accepted_rows(staging)},
    members AS {distinct_members("accepted")},
    keyed AS (SELECT * FROM {with_ids("accepted", "members")} WHERE sku IS NOT NULL),
    books AS (SELECT * EXCLUDE (author_id) FROM keyed
              QUALIFY row_seq = min(row_seq) OVER (PARTITION BY sku)),
    pairs AS (SELECT DISTINCT sku, author_id, ten_tac_gia AS author_name FROM keyed)"""


# CTEs for the rows an incremental load inserts: new_members, new_books and new_pairs.
INCREMENTAL_LOAD_CTES = f"""
    accepted AS MATERIALIZED {accepted_rows("cleaned_data")},
    stored AS {STORED_MEMBERS},
    new_members AS (
        SELECT dimension,
               (SELECT coalesce(max(member_id), 0) FROM stored WHERE dimension = m.dimension)
                   + row_number() OVER (PARTITION BY dimension ORDER BY first_row_seq) AS member_id,
               member_name, first_row_seq
        FROM {distinct_members("accepted")} m
        WHERE NOT EXISTS (SELECT 1 FROM stored WHERE dimension = m.dimension
                          AND member_name IS NOT DISTINCT FROM m.member_name)),
    members AS (SELECT * FROM stored UNION ALL BY NAME SELECT * FROM new_members),
    keyed AS (SELECT * FROM {with_ids("accepted", "members")} WHERE sku IS NOT NULL),
    new_books AS (SELECT * FROM keyed ANTI JOIN sach USING (sku)
                  QUALIFY row_seq = min(row_seq) OVER (PARTITION BY sku)),
    new_pairs AS (SELECT sku, author_id FROM keyed
                  EXCEPT SELECT sku, author_id FROM sach_tac_gia)"""

WAREHOUSE_LOAD = f"""
WITH {first_load_ctes("cleaned_data")}
SELECT {", ".join(BOOKS.columns)}, author_id, author_name, ten_nxb, ten_ncc,
       the_loai AS ten_the_loai
FROM books JOIN pairs USING (sku)
"""

WAREHOUSE_LOAD_INCREMENTAL = f"""
WITH {INCREMENTAL_LOAD_CTES}
SELECT table_name, sku, member_id, member_name, ten_sach, gia_moi, gia_cu, nxb_id, ncc_id, tl_id
FROM (SELECT dimension AS table_name, member_id, member_name FROM new_members
      UNION ALL BY NAME SELECT 'sach' AS table_name, * FROM new_books
      UNION ALL BY NAME
      SELECT 'sach_tac_gia' AS table_name, sku, author_id AS member_id FROM new_pairs)
"""

INCREMENTAL_LOAD = f"""
WITH checked AS (
    SELECT *, CASE
        WHEN sku IS NULL THEN 'null_key'
        WHEN sku IN (SELECT sku FROM sach) THEN 'stored'
        WHEN {too_long(BOOKS)} THEN 'too_long'
        WHEN nxb_id IS NOT NULL AND nxb_id NOT IN (SELECT id FROM nha_xuat_ban)
          OR ncc_id IS NOT NULL AND ncc_id NOT IN (SELECT id FROM nha_cung_cap)
          OR tl_id IS NOT NULL AND tl_id NOT IN (SELECT the_loai_id FROM the_loai)
            THEN 'unknown_parent'
    END AS refusal
    FROM {nan_as_null("sach_incoming")}),
judged AS (
    SELECT *, coalesce(refusal, IF(row_no = min(row_no) OVER (PARTITION BY sku, refusal),
                                   'inserted', 'duplicate')) AS outcome
    FROM checked),
written AS (
    SELECT sku, ten_sach, gia_moi, gia_cu FROM sach
    UNION ALL SELECT sku, ten_sach, gia_moi, gia_cu FROM judged WHERE outcome = 'inserted')
SELECT row_no, sku, outcome, written.ten_sach, written.gia_moi, written.gia_cu
FROM judged LEFT JOIN written USING (sku)
"""

INCREMENTAL_LOAD_BRIDGE = """
WITH judged AS (
    SELECT sku, author_id, copies,
           CASE WHEN sku IS NULL OR author_id IS NULL THEN 'null_key'
                WHEN is_stored THEN 'stored'
                WHEN sku NOT IN (SELECT sku FROM sach) THEN 'unknown_book'
                WHEN author_id NOT IN (SELECT author_id FROM tac_gia) THEN 'unknown_author'
                ELSE 'inserted' END AS outcome
    FROM (SELECT sku, author_id, count(*) AS copies FROM sach_tac_gia_incoming GROUP BY ALL)
    LEFT JOIN (SELECT *, true AS is_stored FROM sach_tac_gia) USING (sku, author_id))
SELECT *, (outcome IN ('stored', 'inserted'))::BIGINT AS rows_after FROM judged
"""

LOAD_DRY_RUN = f"""
WITH {INCREMENTAL_LOAD_CTES},
introduced AS (SELECT first_row_seq AS row_seq, count(*) AS names FROM new_members GROUP BY ALL)
SELECT s.row_seq, s.sku,
       CASE WHEN fits IS NULL THEN 'too_long'
            WHEN s.sku IS NULL THEN 'null_key'
            WHEN s.sku IN (SELECT sku FROM sach) THEN 'stored'
            WHEN s.row_seq > b.row_seq THEN 'duplicate'
            ELSE 'inserted' END AS outcome,
       IF(fits, b.row_seq, NULL) AS kept_row_seq,
       coalesce(names, 0)::INT AS new_members
FROM cleaned_data s
LEFT JOIN (SELECT row_seq, true AS fits FROM accepted) USING (row_seq)
LEFT JOIN introduced USING (row_seq)
LEFT JOIN new_books b ON b.sku = s.sku
"""

KEY_LOOKUP = f"""
SELECT row_seq, sku, author_id, ncc_id, nxb_id, tl_id,
       NOT EXISTS (SELECT 1 FROM sach WHERE sku = k.sku) AS sku_is_new,
       NOT EXISTS (SELECT 1 FROM sach_tac_gia WHERE sku = k.sku AND author_id = k.author_id)
           AS pair_is_new
FROM {with_ids("cleaned_data", STORED_MEMBERS)} k
"""

TARGET_KEY_SCAN = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, count(*) AS row_count,
           count(DISTINCT row({", ".join(table.key)})) AS distinct_keys,
           {"NULL" if table.parents else f"max({table.key[0]})"} AS max_id
    FROM {table.name}""" for table in WAREHOUSE)

ANTI_JOIN_KEY = f"""
SELECT m.dimension AS table_name, m.member_name AS natural_key, first_row_seq, staging_rows
FROM {distinct_members("cleaned_data")} m ANTI JOIN {STORED_MEMBERS} s
  ON s.dimension = m.dimension AND s.member_name IS NOT DISTINCT FROM m.member_name
UNION ALL
SELECT 'sach', sku, min(row_seq), count(*) FROM cleaned_data ANTI JOIN sach USING (sku) GROUP BY sku
"""

ANTI_JOIN_COMPOSITE = """
SELECT sku, author_id, count(*) AS copies
FROM sach_tac_gia_incoming ANTI JOIN sach_tac_gia USING (sku, author_id) GROUP BY ALL
"""

DISTINCT_MEMBERS = f"""
SELECT dimension, member_name, first_row_seq, staging_rows FROM {distinct_members("cleaned_data")}
"""

SURROGATE_KEY = f"WITH {INCREMENTAL_LOAD_CTES} SELECT * FROM new_members"

DIM_AUTHOR = f"""
SELECT member_id AS author_id, member_name AS author_name, first_row_seq
FROM {distinct_members("cleaned_data")} WHERE dimension = 'tac_gia'
"""

_DIMENSION_QUERY_TEMPLATE = """
SELECT row_number() OVER (ORDER BY min(row_seq)) AS {0.id_column}, {0.source} AS {0.name_column}
FROM cleaned_data GROUP BY {0.source}
"""

DIM_SUPPLIER = _DIMENSION_QUERY_TEMPLATE.format(SUPPLIER)
DIM_PUBLISHER = _DIMENSION_QUERY_TEMPLATE.format(PUBLISHER)
DIM_CATEGORY = _DIMENSION_QUERY_TEMPLATE.format(CATEGORY)

DIM_SUPPLIER_PUBLISHER_CATEGORY = f"""
SELECT dimension, member_id, member_name, first_row_seq
FROM {distinct_members("cleaned_data")} WHERE dimension <> 'tac_gia'
"""

BOOK_TABLE = f"""
WITH members AS {distinct_members("cleaned_data")}
SELECT row_seq, {", ".join(BOOK_FIELDS)}, nxb_id, ncc_id, tl_id
FROM {with_ids(nan_as_null("cleaned_data"), "members")}
"""

BOOK_AUTHOR_BRIDGE = f"""
WITH members AS {distinct_members("cleaned_data")}
SELECT DISTINCT sku, author_id FROM {with_ids("cleaned_data", "members")} WHERE sku IS NOT NULL
"""

AUTHOR_SPLIT_BRIDGE = """
WITH lists AS (SELECT sku, row_seq, regexp_split_to_array(ten_tac_gia, '[,;]') AS pieces
               FROM cleaned_data),
credits AS (SELECT sku, row_seq, trim(unnest(pieces), ' ') AS author_name,
                   generate_subscripts(pieces, 1) AS place
            FROM lists),
authors AS (SELECT author_name, row_number() OVER (ORDER BY min([row_seq, place])) AS author_id
            FROM credits WHERE author_name <> '' GROUP BY author_name)
SELECT sku, author_id, author_name, min(row_seq) AS first_row_seq
FROM credits JOIN authors USING (author_name) WHERE sku IS NOT NULL GROUP BY ALL
"""

BOOK_UPSERT = f"""
WITH latest AS (
    SELECT * FROM {accepted_rows("cleaned_data")} WHERE sku IS NOT NULL
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY sku))
SELECT coalesce(b.sku, s.sku) AS sku, IF(b.sku IS NULL, s.ten_sach, b.ten_sach) AS ten_sach,
       coalesce(s.gia_moi, b.gia_moi) AS gia_moi, coalesce(s.gia_cu, b.gia_cu) AS gia_cu,
       coalesce(s.giam_gia, b.giam_gia) AS giam_gia, coalesce(s.rating, b.rating) AS rating,
       coalesce(s.review_count, b.review_count) AS review_count,
       CASE WHEN b.sku IS NULL THEN 'inserted'
            WHEN coalesce(s.gia_moi, b.gia_moi) IS DISTINCT FROM b.gia_moi
              OR coalesce(s.gia_cu, b.gia_cu) IS DISTINCT FROM b.gia_cu
              OR coalesce(s.giam_gia, b.giam_gia) IS DISTINCT FROM b.giam_gia
              OR coalesce(s.rating, b.rating) IS DISTINCT FROM b.rating
              OR coalesce(s.review_count, b.review_count) IS DISTINCT FROM b.review_count
                THEN 'updated'
            ELSE 'unchanged' END AS action
FROM {nan_as_null("sach")} b FULL JOIN latest s ON s.sku = b.sku
"""

AUTHOR_VARIANT_MERGE = f"""
WITH id_map AS (
    SELECT author_id, min(author_id) OVER (PARTITION BY {normalize_name("author_name")}) AS kept_id
    FROM tac_gia),
repointed AS (
    SELECT sku, coalesce(kept_id, author_id) AS author_id
    FROM sach_tac_gia LEFT JOIN id_map USING (author_id))
SELECT sku, author_id, author_name, count(*) AS merged_rows
FROM repointed LEFT JOIN tac_gia USING (author_id) GROUP BY ALL
"""

_CORRECTED_IDS = ", ".join(f"""
    IF(EXISTS (SELECT 1 FROM cleaned_data s JOIN {dim.name} m
                 ON m.{dim.name_column} IS NOT DISTINCT FROM s.{dim.source}
               WHERE s.sku = b.sku AND m.{dim.id_column} = b.{dim.link}),
       NULL,
       (SELECT first(m.{dim.id_column} ORDER BY row_seq, m.{dim.id_column})
        FROM cleaned_data s JOIN {dim.name} m ON m.{dim.name_column} = s.{dim.source}
        WHERE s.sku = b.sku)) AS better_{dim.link}""" for dim in BOOK_DIMENSIONS)

BOOK_LINK_REPAIR = f"""
SELECT sku, coalesce(better_nxb_id, nxb_id) AS nxb_id, coalesce(better_ncc_id, ncc_id) AS ncc_id,
       coalesce(better_tl_id, tl_id) AS tl_id,
       list_count([better_nxb_id, better_ncc_id, better_tl_id])::INT AS repaired_links
FROM (SELECT *, {_CORRECTED_IDS} FROM sach b)
"""


def _corrected_column_sql(name: str) -> str:
    fix = f"new_values[list_position(fixed_columns, '{name}')]"
    return f"IF('{name}' IN fixed_columns, {cast_text(fix, FIELDS[name])}, {name}) AS {name}"


QUARANTINE_REPLAY = f"""
WITH fixes AS (
    SELECT quarantine_id, list(column_name ORDER BY fix_seq DESC) AS fixed_columns,
           list(new_value ORDER BY fix_seq DESC) AS new_values
    FROM quarantine_fixes WHERE column_name IN {tuple(FIELDS)} GROUP BY quarantine_id),
corrected AS (
    SELECT quarantine_id, fixed_columns, {", ".join(map(_corrected_column_sql, FIELDS))}
    FROM (SELECT DISTINCT * FROM {nan_as_null("quarantined_rows")})
    LEFT JOIN fixes USING (quarantine_id)),
checked AS (
    SELECT *, CASE WHEN fixed_columns IS NULL THEN 'waiting'
                   WHEN {too_long(STAGING)} THEN 'too_long'
                   WHEN sku IS NULL THEN 'null_key' END AS refusal
    FROM corrected),
released AS MATERIALIZED (
    SELECT *, CASE WHEN sku IN (SELECT sku FROM sach) THEN 'stored'
                   WHEN quarantine_id > min(quarantine_id) OVER (PARTITION BY sku) THEN 'duplicate'
                   ELSE 'inserted' END AS outcome
    FROM checked WHERE refusal IS NULL),
books AS (
    SELECT sku, ten_sach, gia_moi, so_trang, ten_nxb, ten_ncc, ten_the_loai
    FROM sach LEFT JOIN nha_xuat_ban p ON p.id = nxb_id LEFT JOIN nha_cung_cap s ON s.id = ncc_id
    LEFT JOIN the_loai ON the_loai_id = tl_id
    UNION ALL SELECT sku, ten_sach, gia_moi, so_trang, ten_nxb, ten_ncc, the_loai
    FROM released WHERE outcome = 'inserted'),
pairs AS (
    SELECT sku, author_id, NULL AS new_name FROM sach_tac_gia
    UNION SELECT sku, min(author_id), IF(min(author_id) IS NULL, ten_tac_gia, NULL)
    FROM released LEFT JOIN tac_gia ON author_name IS NOT DISTINCT FROM ten_tac_gia
    GROUP BY sku, ten_tac_gia)
SELECT quarantine_id, sku, outcome, books.* EXCLUDE (sku), author_count
FROM (SELECT quarantine_id, sku, outcome FROM released) JOIN books USING (sku)
JOIN (SELECT sku, count(*) AS author_count FROM pairs GROUP BY sku) USING (sku)
UNION ALL BY NAME
SELECT quarantine_id, sku, refusal AS outcome FROM checked WHERE refusal IS NOT NULL
"""
