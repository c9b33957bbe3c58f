"""DuckDB SQL equivalents of the data quality checks and audits."""

from shelfworks.model import FIELDS, INCOMING_BOOKS, STAGING, MAX_TEXT_LENGTH
from shelfworks.operators.sql import (
    BOOK_INSERTS,
    DOCUMENT_EVENTS,
    STORED_MEMBERS,
    ascii_lower,
    distinct_members,
    member_links,
    nan_as_null,
    utf16_length,
    with_fields,
)
from shelfworks.plans.changes.sql import CHANGE_LOG_APPLY
from shelfworks.plans.quality.warehouse_audits import COMPARED_FIELDS

CHECK_PRIMARY_KEY = """
WITH keys AS (
    SELECT 'sach_incoming' AS table_name, sku, NULL::BIGINT AS author_id, sku IS NULL AS has_null,
           count(*) AS row_count, min(row_no) AS first_row_no
    FROM sach_incoming GROUP BY sku
    UNION ALL
    SELECT 'sach_tac_gia_incoming', sku, author_id, sku IS NULL OR author_id IS NULL, count(*), NULL
    FROM sach_tac_gia_incoming GROUP BY sku, author_id)
SELECT table_name, sku, author_id, IF(has_null, 'null_key', 'duplicate') AS reason, row_count,
       IF(has_null, row_count, row_count - 1) AS rejected_rows,
       IF(has_null, NULL, first_row_no) AS kept_row_no
FROM keys WHERE has_null OR row_count > 1
"""

CHECK_FOREIGN_KEY = """
WITH orphans(child_table, child_column, missing_value) AS (
    SELECT 'sach_incoming', 'nxb_id', nxb_id::VARCHAR
    FROM sach_incoming ANTI JOIN nha_xuat_ban ON id = nxb_id
    UNION ALL SELECT 'sach_incoming', 'ncc_id', ncc_id::VARCHAR
    FROM sach_incoming ANTI JOIN nha_cung_cap ON id = ncc_id
    UNION ALL SELECT 'sach_incoming', 'tl_id', tl_id::VARCHAR
    FROM sach_incoming ANTI JOIN the_loai ON the_loai_id = tl_id
    UNION ALL SELECT 'sach_tac_gia_incoming', 'author_id', author_id::VARCHAR
    FROM sach_tac_gia_incoming ANTI JOIN tac_gia USING (author_id)
    UNION ALL SELECT 'sach_tac_gia_incoming', 'sku', sku
    FROM sach_tac_gia_incoming ANTI JOIN sach USING (sku) ANTI JOIN sach_incoming USING (sku))
SELECT *, count(*) AS child_rows FROM orphans WHERE missing_value IS NOT NULL GROUP BY ALL
"""

_LENGTH_LIMITED_VALUES = " UNION ALL ".join(
    f"SELECT '{table.name}', {table.key[0]}, '{name}', {name} FROM {table.name}"
    for table in (STAGING, INCOMING_BOOKS)
    for name in table.bounded_text
)

CHECK_LENGTH = f"""
WITH cells(table_name, row_id, column_name, content) AS ({_LENGTH_LIMITED_VALUES})
SELECT table_name, row_id, column_name, length(content)::INT AS code_points,
       {utf16_length("content")}::INT AS utf16_units, code_points > {MAX_TEXT_LENGTH} AS breaks_staging
FROM cells WHERE utf16_units > {MAX_TEXT_LENGTH}
"""

CHECK_KEY_COLLATION = f"""
WITH known AS (
    SELECT sku, {ascii_lower("rtrim(sku, ' ')")} AS folded_sku,
           bool_or(row_seq IS NULL) AS is_stored,
           count(row_seq) AS staging_rows, min(row_seq) AS first_row_seq
    FROM (SELECT sku, row_seq FROM cleaned_data UNION ALL SELECT sku, NULL FROM sach)
    WHERE sku IS NOT NULL GROUP BY sku)
SELECT sku, folded_sku, count(*) OVER same_key AS spellings, is_stored, staging_rows,
       coalesce(min(sku) FILTER (is_stored) OVER same_key,
                arg_min(sku, first_row_seq) OVER same_key) AS winner_sku
FROM known WINDOW same_key AS (PARTITION BY folded_sku) QUALIFY spellings > 1
"""

CHECK_PRICES = f"""
SELECT * FROM (
    SELECT row_seq,
           unnest([
               IF(isfinite(gia_moi) AND gia_moi <= 0, 'not_positive', NULL),
               IF(isfinite(gia_moi) AND isfinite(gia_cu) AND gia_moi > gia_cu, 'above_list', NULL),
               IF(isfinite(gia_moi) AND isfinite(gia_cu) AND isfinite(giam_gia) AND gia_cu > 0
                  AND abs(100 * (gia_cu - gia_moi) / gia_cu - abs(giam_gia)) > 1,
                  'discount_mismatch', NULL)]) AS rule,
           sku, gia_moi, gia_cu, giam_gia
    FROM {nan_as_null("cleaned_data")})
WHERE rule IS NOT NULL
"""

WAREHOUSE_INTEGRITY_AUDIT = f"""
WITH members AS {STORED_MEMBERS}
SELECT 'repeated_name' AS finding, dimension AS table_name, member_id::VARCHAR AS row_key
FROM members QUALIFY member_id > min(member_id) OVER (PARTITION BY dimension, member_name)
UNION SELECT 'unused_member', dimension, member_id::VARCHAR
FROM members ANTI JOIN {member_links("sach", "sach_tac_gia")} USING (dimension, member_id)
UNION SELECT 'no_author', 'sach', sku FROM sach ANTI JOIN sach_tac_gia USING (sku)
UNION SELECT 'null_link', 'sach', sku FROM sach
WHERE nxb_id IS NULL OR ncc_id IS NULL OR tl_id IS NULL
UNION SELECT 'orphan', 'sach', sku FROM sach
WHERE nxb_id IS NOT NULL AND nxb_id NOT IN (SELECT id FROM nha_xuat_ban)
   OR ncc_id IS NOT NULL AND ncc_id NOT IN (SELECT id FROM nha_cung_cap)
   OR tl_id IS NOT NULL AND tl_id NOT IN (SELECT the_loai_id FROM the_loai)
UNION SELECT 'orphan', 'sach_tac_gia', sku FROM sach_tac_gia
WHERE sku NOT IN (SELECT sku FROM sach) OR author_id NOT IN (SELECT author_id FROM tac_gia)
"""

ID_DRIFT_AUDIT = f"""
WITH stored AS {STORED_MEMBERS},
fresh AS (
    SELECT *, (SELECT min(member_id) FROM stored WHERE dimension = m.dimension
               AND member_name IS NOT DISTINCT FROM m.member_name) AS stored_id
    FROM {distinct_members("cleaned_data")} m)
SELECT f.dimension, f.member_id AS fresh_id, f.member_name, stored_id, staging_rows,
       CASE WHEN holder.member_id IS NULL THEN IF(stored_id IS NULL, 'free', 'dangling')
            WHEN holder.member_name IS NOT DISTINCT FROM f.member_name THEN 'same'
            ELSE IF(stored_id IS NULL, 'collision', 'wrong_member') END AS verdict
FROM fresh f
LEFT JOIN stored holder ON holder.dimension = f.dimension AND holder.member_id = f.member_id
"""


def _stale_column_sql(name: str) -> str:
    suffix = "text" if FIELDS[name] == "string" else "number"
    return f"""
    SELECT sku, '{name}' AS column_name, row_seq,
           stored.{name} AS stored_{suffix}, staged.{name} AS staged_{suffix}
    FROM stored JOIN staged USING (sku) WHERE stored.{name} IS DISTINCT FROM staged.{name}"""


STALE_BOOK_AUDIT = f"""
WITH staged AS (
    SELECT * FROM {nan_as_null("cleaned_data")}
    QUALIFY row_seq = max(row_seq) OVER (PARTITION BY sku)),
stored AS (
    SELECT b.*, ten_nxb, ten_ncc, ten_the_loai AS the_loai
    FROM {nan_as_null("sach")} b
    LEFT JOIN nha_xuat_ban p ON p.id = nxb_id
    LEFT JOIN nha_cung_cap s ON s.id = ncc_id
    LEFT JOIN the_loai ON the_loai_id = tl_id)
SELECT sku, column_name, row_seq, stored_text, staged_text, stored_number, staged_number
FROM ({" UNION ALL BY NAME ".join(map(_stale_column_sql, COMPARED_FIELDS))})
"""

SKU_STAGE_RECONCILE = f"""
WITH sightings AS (
    SELECT sku, 1 AS stage FROM {with_fields("book_documents", "doc_json", ["sku"])}
    UNION ALL SELECT sku, 2 FROM {with_fields(BOOK_INSERTS, "full_document", ["sku"])}
    UNION ALL SELECT sku, 3 FROM cleaned_data
    UNION ALL SELECT sku, 4 FROM sach)
SELECT sku, count(*) FILTER (stage = 1) AS documents, count(*) FILTER (stage = 2) AS messages,
       count(*) FILTER (stage = 3) AS staging_rows, max(stage) = 4 AS in_warehouse,
       ['collection', 'feed', 'staging', 'warehouse'][max(stage)] AS furthest_stage
FROM sightings WHERE sku IS NOT NULL GROUP BY sku
"""

_CHANGES_AND_CAPTURED = f"""changes AS (
    SELECT *, operation_type IN ('update', 'replace', 'delete') AS missed FROM {DOCUMENT_EVENTS}),
versions AS (
    SELECT doc_id, doc_json, NULL AS event_seq FROM book_documents
    UNION ALL SELECT doc_id, full_document, event_seq FROM changes WHERE operation_type = 'insert'),
captured AS (
    SELECT doc_id, first(sku ORDER BY event_seq NULLS FIRST) AS sku
    FROM {with_fields("versions", "doc_json", ["sku"])} GROUP BY doc_id)"""

MISSED_CHANGE_AUDIT = f"""
WITH {_CHANGES_AND_CAPTURED}
SELECT doc_id, count(*) FILTER (operation_type = 'update') AS updates,
       count(*) FILTER (operation_type = 'replace') AS replaces,
       count(*) FILTER (operation_type = 'delete') AS deletes,
       timezone('UTC', min(cluster_time) FILTER (missed)) AS first_missed_time,
       timezone('UTC', max(cluster_time) FILTER (missed)) AS last_missed_time,
       arg_max(operation_type, event_seq) AS last_operation,
       captured.sku, count(sach.sku) > 0 AS in_warehouse
FROM changes LEFT JOIN captured USING (doc_id) LEFT JOIN sach ON sach.sku = captured.sku
GROUP BY doc_id, captured.sku HAVING bool_or(missed)
"""

WITHDRAWN_BOOK_AUDIT = f"""
WITH versions AS (
    SELECT doc_id, NULL AS event_seq, NULL AS cluster_time, doc_json AS body, true AS is_whole
    FROM book_documents
    UNION ALL
    SELECT doc_id, event_seq, cluster_time, IF(operation_type = 'delete', NULL, full_document), true
    FROM {DOCUMENT_EVENTS} WHERE operation_type IN ('insert', 'replace', 'delete')
    UNION ALL
    SELECT doc_id, event_seq, cluster_time, IF(cleared, NULL, updated_fields), cleared
    FROM (SELECT *, list_contains(list_transform(removed_fields, lambda it: {ascii_lower("it")}),
                                  'sku') AS cleared
          FROM (SELECT *, update_description.* FROM {DOCUMENT_EVENTS}))
    WHERE operation_type = 'update'),
steps AS (
    SELECT doc_id, cluster_time, sku AS held,
           lag(sku) OVER (PARTITION BY doc_id ORDER BY event_seq NULLS FIRST) AS lost
    FROM {with_fields("versions", "body", ["sku"])} WHERE is_whole OR sku_json IS NOT NULL)
SELECT sku, ten_sach, count(DISTINCT doc_id) AS documents,
       timezone('UTC', max(cluster_time)) AS withdrawn_at
FROM sach ANTI JOIN ({CHANGE_LOG_APPLY}) USING (sku)
JOIN steps ON sku = lost AND held IS DISTINCT FROM lost
GROUP BY sku, ten_sach
"""
