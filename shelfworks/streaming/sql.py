"""DuckDB reference SQL for the streaming queries' output once all input has been processed."""

from shelfworks.model import FIELDS, STAGING
from shelfworks.operators.sql import (
    BOOK_INSERTS,
    DECODED_MESSAGES,
    DOCUMENT_EVENTS,
    IS_BOOK_INSERT,
    LOGGED_EVENTS,
    IN_BOOK_COLLECTION,
    is_valid_price,
    too_long,
    with_fields,
)
from shelfworks.plans.warehouse.sql import first_load_ctes

_TYPED_INSERTS = f"""(
    SELECT feed_offset, timezone('UTC', msg_ts) AS msg_ts, doc_id, {", ".join(FIELDS)}
    FROM {with_fields(BOOK_INSERTS, "full_document")})"""

FULL_DOCUMENT_LOOKUP = f"""
SELECT event_seq, operation_type, doc_id,
       CASE WHEN operation_type <> 'update' THEN 'none' WHEN doc_json IS NULL THEN 'missing'
            ELSE 'found' END AS lookup,
       IF(operation_type = 'update', doc_json, full_document) AS full_document
FROM {LOGGED_EVENTS} LEFT JOIN book_documents USING (doc_id) WHERE {IN_BOOK_COLLECTION}
"""

FEED_TO_STAGING = f"""
SELECT feed_offset, {", ".join(FIELDS)}
FROM {_TYPED_INSERTS} WHERE NOT {too_long(STAGING, in_code_points=True)}
"""

FEED_TO_WAREHOUSE = f"""
WITH staged AS MATERIALIZED (SELECT feed_offset AS row_seq, * FROM {_TYPED_INSERTS}),
{first_load_ctes("staged")}
SELECT sku, author_id, author_name, ten_sach, gia_moi, gia_cu, review_count, nxb_id, ncc_id, tl_id
FROM books JOIN pairs USING (sku)
"""

CATALOG_END_TO_END = f"""
WITH arrivals AS (
    SELECT doc_json, row_number() OVER (ORDER BY event_seq NULLS FIRST, doc_id) AS row_seq
    FROM (SELECT doc_id, doc_json, NULL AS event_seq FROM book_documents
          UNION ALL SELECT doc_id, full_document, event_seq
          FROM {LOGGED_EVENTS} WHERE operation_type = 'insert' AND {IN_BOOK_COLLECTION})),
staged AS MATERIALIZED (
    SELECT row_seq, {", ".join(FIELDS)}
    FROM {with_fields("arrivals", "doc_json")} WHERE parsed IS NOT NULL),
{first_load_ctes("staged")}
SELECT sku, ten_sach, gia_moi, gia_cu, rating, review_count, ten_nxb, ten_ncc,
       the_loai AS ten_the_loai, count(*) AS author_count
FROM books JOIN pairs USING (sku) GROUP BY ALL
"""

STREAM_INSERT_DEDUP = f"""
SELECT doc_id, feed_offset, msg_ts, sku, ten_sach, gia_moi
FROM {_TYPED_INSERTS} WHERE doc_id IS NOT NULL
QUALIFY feed_offset = min(feed_offset) OVER (PARTITION BY doc_id)
"""

STREAM_NEW_BOOKS = f"""
SELECT sku, feed_offset, msg_ts, ten_sach, ten_tac_gia, the_loai, gia_moi
FROM {_TYPED_INSERTS} ANTI JOIN sach USING (sku) WHERE sku IS NOT NULL
QUALIFY feed_offset = min(feed_offset) OVER (PARTITION BY sku)
"""

STREAM_PRICE_CHANGES = f"""
WITH prices AS (
    SELECT feed_offset, sku, msg_ts, gia_moi FROM {_TYPED_INSERTS}
    UNION ALL SELECT NULL, sku, NULL, gia_moi FROM sach)
SELECT feed_offset, sku, msg_ts,
       lag(gia_moi) OVER (PARTITION BY sku ORDER BY feed_offset NULLS FIRST) AS old_price,
       gia_moi AS new_price, gia_moi / old_price AS price_ratio
FROM prices WHERE sku IS NOT NULL AND {is_valid_price("gia_moi")} QUALIFY old_price <> gia_moi
"""

STREAM_FEED_HEALTH = f"""
WITH timed AS (
    SELECT *, {IS_BOOK_INSERT} AS is_insert, floor(epoch(msg_ts))::BIGINT - event_second AS lag_s
    FROM {DECODED_MESSAGES})
SELECT date_trunc('hour', timezone('UTC', msg_ts)) AS hour_start, count(*) AS messages,
       count(*) FILTER (status <> 'ok') AS malformed, count(*) FILTER (is_insert) AS book_inserts,
       count(*) FILTER (status = 'ok' AND NOT is_insert) AS ignored,
       count(*) FILTER (lag_s > 3600) AS late, max(lag_s) AS max_lag_s
FROM timed GROUP BY ALL
"""

STREAM_CRAWL_SESSIONS = f"""
WITH inserts AS (
    SELECT ns.db AS ns_db, ns.coll AS ns_coll, timezone('UTC', cluster_time) AS moment, sku
    FROM {with_fields(LOGGED_EVENTS, "full_document", ["sku"])}
    WHERE operation_type = 'insert' AND ns.db IS NOT NULL AND ns.coll IS NOT NULL),
gaps AS (
    SELECT *, moment - lag(moment) OVER (PARTITION BY ns_db, ns_coll ORDER BY moment) AS gap
    FROM inserts),
runs AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE)
                  OVER (PARTITION BY ns_db, ns_coll ORDER BY moment) AS run
    FROM gaps)
SELECT ns_db, ns_coll, min(moment) AS run_start, max(moment) AS run_end, count(*) AS inserts,
       count(DISTINCT sku) AS distinct_skus
FROM runs GROUP BY ns_db, ns_coll, run
"""

STREAM_INSERT_FOLLOWUPS = f"""
SELECT i.event_seq AS insert_seq, c.event_seq AS change_seq, doc_id, i.sku, c.operation_type,
       epoch_us(c.cluster_time) - epoch_us(i.cluster_time) AS delay_us
FROM {with_fields(DOCUMENT_EVENTS, "full_document", ["sku"])} i
JOIN {DOCUMENT_EVENTS} c USING (doc_id)
WHERE i.operation_type = 'insert' AND c.operation_type IN ('update', 'replace', 'delete')
  AND c.event_seq > i.event_seq AND delay_us BETWEEN 0 AND 86400000000
"""

WAREHOUSE_CHANGE_SYNC = f"""
WITH live AS (
    SELECT feed_offset, {", ".join(FIELDS)} FROM {with_fields(DECODED_MESSAGES, "full_document")}
    WHERE {IN_BOOK_COLLECTION} AND doc_id IS NOT NULL AND (
        operation_type = 'delete' OR operation_type IN ('insert', 'replace', 'update')
        AND full_document IS NOT NULL AND NOT {too_long(STAGING)})
    QUALIFY feed_offset = max(feed_offset) OVER (PARTITION BY doc_id)
        AND operation_type <> 'delete')
SELECT sku, ten_sach, gia_moi, gia_cu, rating, review_count, ten_nxb, ten_ncc,
       the_loai AS ten_the_loai, count(DISTINCT [ten_tac_gia]) OVER same_sku AS author_count
FROM live WHERE sku IS NOT NULL
WINDOW same_sku AS (PARTITION BY sku) QUALIFY feed_offset = max(feed_offset) OVER same_sku
"""
