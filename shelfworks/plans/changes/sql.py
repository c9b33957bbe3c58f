"""DuckDB SQL equivalents of the CDC queries."""

from shelfworks.operators.sql import (
    BOOK_INSERTS,
    DECODED_MESSAGES,
    DOCUMENT_EVENTS,
    IN_BOOK_COLLECTION,
    ascii_lower,
    with_fields,
)

CHANGE_FEED_SOURCE = f"""
SELECT feed_offset, operation_type, doc_id, event_second FROM {DECODED_MESSAGES} WHERE {IN_BOOK_COLLECTION}
"""

INSERT_ONLY_FILTER = f"""
SELECT feed_offset, timezone('UTC', msg_ts) AS msg_ts, doc_id, sku
FROM {with_fields(BOOK_INSERTS, "full_document", ["sku"])}
"""

SNAPSHOT_THEN_TAIL = f"""
WITH tail AS (
    SELECT doc_id, count(*) AS inserts, min(event_seq) AS first_event_seq,
           first(full_document ORDER BY event_seq) AS full_document
    FROM {DOCUMENT_EVENTS} WHERE operation_type = 'insert' GROUP BY doc_id)
SELECT doc_id,
       CASE WHEN inserts IS NULL THEN 'snapshot' WHEN d.doc_json IS NULL THEN 'tail' ELSE 'both' END
           AS origin,
       (d.doc_json IS NOT NULL)::BIGINT + coalesce(inserts, 0) AS deliveries,
       first_event_seq, coalesce(d.doc_json, full_document) AS doc_json
FROM book_documents d FULL JOIN tail USING (doc_id)
"""

_STATE_FIELDS = ("sku", "ten_sach", "gia_moi", "giam_gia", "review_count", "mo_ta")
_LAST_VALUES = ", ".join(
    f"""last(IF(list_contains(removed, '{name}'), NULL, {name}) ORDER BY step)
        FILTER (operation <> 'update' OR {name}_json IS NOT NULL
                OR list_contains(removed, '{name}'))
        AS {name}""" for name in _STATE_FIELDS
)

CHANGE_LOG_APPLY = f"""
WITH changes AS (
    SELECT doc_id, NULL AS event_seq, 'insert' AS operation, doc_json AS body, NULL AS removed
    FROM book_documents
    UNION ALL
    SELECT doc_id, event_seq, operation_type, full_document, NULL
    FROM {DOCUMENT_EVENTS} WHERE operation_type IN ('insert', 'replace', 'delete')
    UNION ALL
    SELECT doc_id, event_seq, operation_type, update_description.updated_fields,
           list_transform(update_description.removed_fields, lambda it: {ascii_lower("it")})
    FROM {DOCUMENT_EVENTS} WHERE operation_type = 'update'),
steps AS (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY event_seq NULLS FIRST) AS step
    FROM changes),
since_last_reset AS (
    SELECT * FROM steps
    QUALIFY step >= max(step) FILTER (operation <> 'update') OVER (PARTITION BY doc_id))
SELECT doc_id, {_LAST_VALUES}, max(event_seq) AS last_event_seq
FROM {with_fields("since_last_reset", "body", _STATE_FIELDS)}
GROUP BY doc_id HAVING first(operation ORDER BY step) <> 'delete'
"""
