"""DuckDB SQL equivalents of the reports."""

from shelfworks.model import BOOK_FIELDS
from shelfworks.operators.sql import (
    BOOK_INSERTS,
    ascii_lower,
    is_valid_price,
    with_fields,
)

_YEAR = "TRY_CAST(regexp_extract(replace(nam_xb, ' ', ''), '^([0-9]{1,2}/)?([0-9]{4})$', 2) AS INT)"
_NUMBER = r"([0-9]+(?:\.[0-9]+)?)"
_NAMED_BOOK_AUTHORS = """(
    SELECT sku, author_id, author_name FROM sach_tac_gia JOIN tac_gia USING (author_id)
    WHERE trim(author_name, ' ') <> '')"""

CATALOG_EXPORT = f"""
WITH bylines AS (
    SELECT sku, string_agg(author_name, ' | ' ORDER BY author_id) AS authors,
           count(author_name) AS names
    FROM sach_tac_gia JOIN tac_gia USING (author_id) GROUP BY sku)
SELECT {", ".join(BOOK_FIELDS)}, ten_nxb, ten_ncc, ten_the_loai, authors,
       coalesce(names, 0) AS author_count
FROM sach LEFT JOIN bylines USING (sku)
LEFT JOIN nha_xuat_ban p ON p.id = nxb_id
LEFT JOIN nha_cung_cap s ON s.id = ncc_id
LEFT JOIN the_loai ON the_loai_id = tl_id
"""

BOOK_ATTRIBUTE_PARSE = f"""
WITH parsed AS (
    SELECT sku, nam_xb,
           regexp_extract({ascii_lower("translate(trong_luong, ', ', '.')")},
                          '^{_NUMBER}(|g|gr|kg)$', ['amount', 'unit']) AS weight,
           regexp_extract({ascii_lower("translate(kich_thuoc, ', ', '.')")},
                          '^{_NUMBER}[x×]{_NUMBER}(?:[x×]{_NUMBER})?(?:cm)?$',
                          ['height', 'width', 'depth']) AS sides
    FROM sach)
SELECT sku, {_YEAR} AS pub_year,
       TRY_CAST(weight.amount AS DOUBLE) * IF(weight.unit = 'kg', 1000, 1) AS weight_g,
       TRY_CAST(sides.height AS DOUBLE) AS height_cm, TRY_CAST(sides.width AS DOUBLE) AS width_cm,
       TRY_CAST(sides.depth AS DOUBLE) AS depth_cm
FROM parsed
"""

CATALOG_ROLLUP = f"""
WITH rolled AS (
    SELECT CASE grouping(tl_id, nxb_id) WHEN 0 THEN 'publisher' WHEN 1 THEN 'category'
                ELSE 'total' END AS level,
           tl_id, nxb_id, count(*) AS books, count(price) AS priced_books, avg(price) AS avg_price,
           min(price) AS min_price, max(price) AS max_price,
           coalesce(sum(weight), 0)::BIGINT AS reviews,
           sum(rating * weight) FILTER (isfinite(rating)) / sum(weight) FILTER (isfinite(rating))
               AS weighted_rating
    FROM (SELECT *, IF({is_valid_price("gia_moi")}, gia_moi, NULL) AS price,
                 IF(review_count > 0, review_count, NULL) AS weight
          FROM sach)
    GROUP BY ROLLUP (tl_id, nxb_id))
SELECT level, tl_id, nxb_id, ten_the_loai, ten_nxb, books, priced_books, avg_price, min_price,
       max_price, reviews, weighted_rating
FROM rolled LEFT JOIN the_loai ON the_loai_id = tl_id LEFT JOIN nha_xuat_ban ON id = nxb_id
"""

TOP_BOOKS_PER_CATEGORY = """
SELECT tl_id,
       row_number() OVER (PARTITION BY tl_id ORDER BY review_count DESC, rating DESC, sku)::INT
           AS book_rank,
       ten_the_loai, sku, ten_sach, review_count, rating, gia_moi
FROM sach LEFT JOIN the_loai ON the_loai_id = tl_id
WHERE tl_id IS NOT NULL AND review_count > 0 AND isfinite(rating) QUALIFY book_rank <= 10
"""

PUBLISHER_YEAR_TREND = f"""
WITH years AS (
    SELECT nxb_id, {_YEAR} AS pub_year, count(*) AS books,
           median(gia_cu) FILTER {is_valid_price("gia_cu")} AS median_price
    FROM sach WHERE nxb_id IS NOT NULL AND pub_year IS NOT NULL GROUP BY ALL)
SELECT y.nxb_id, y.pub_year, ten_nxb, y.books, y.median_price,
       coalesce(earlier.books, 0) AS previous_books, y.books / earlier.books - 1 AS growth,
       sum(y.books) OVER (PARTITION BY y.nxb_id ORDER BY y.pub_year)::BIGINT AS books_to_date
FROM years y
LEFT JOIN years earlier ON earlier.nxb_id = y.nxb_id AND earlier.pub_year = y.pub_year - 1
LEFT JOIN nha_xuat_ban ON id = y.nxb_id
"""

SUPPLIER_CATEGORY_SHARE = """
WITH shares AS (
    SELECT tl_id, ncc_id, count(*) AS books,
           count(*) / sum(count(*)) OVER (PARTITION BY tl_id) AS share
    FROM sach WHERE tl_id IS NOT NULL AND ncc_id IS NOT NULL GROUP BY tl_id, ncc_id)
SELECT tl_id, ncc_id, ten_the_loai, ten_ncc, books, share,
       rank() OVER (PARTITION BY tl_id ORDER BY books DESC)::INT AS share_rank,
       sum(share * share) OVER (PARTITION BY tl_id) AS concentration
FROM shares LEFT JOIN the_loai ON the_loai_id = tl_id LEFT JOIN nha_cung_cap ON id = ncc_id
"""

DISCOUNT_BANDS = """
SELECT tl_id, round(100 * (gia_cu - gia_moi) / gia_cu)::INT // 10 * 10 AS band, ten_the_loai,
       count(*) AS books, avg(gia_cu - gia_moi) AS avg_saving,
       avg(rating) FILTER (isfinite(rating) AND review_count > 0) AS avg_rating,
       median(review_count::DOUBLE) AS median_reviews
FROM sach LEFT JOIN the_loai ON the_loai_id = tl_id
WHERE isfinite(gia_cu) AND gia_moi > 0 AND gia_moi <= gia_cu GROUP BY ALL
"""

AUTHOR_SUMMARY = f"""
SELECT author_id, author_name, count(sku) AS books, count(DISTINCT tl_id) AS categories,
       count(DISTINCT nxb_id) AS publishers,
       coalesce(sum(review_count) FILTER (review_count > 0), 0)::BIGINT AS reviews,
       avg(gia_moi) FILTER {is_valid_price("gia_moi")} AS avg_price,
       first(sku ORDER BY review_count DESC NULLS LAST, sku) AS top_sku
FROM tac_gia LEFT JOIN (SELECT * FROM sach_tac_gia JOIN sach USING (sku)) USING (author_id)
GROUP BY ALL
"""

COAUTHOR_PAIRS = f"""
WITH credits AS (SELECT *, count(*) OVER (PARTITION BY author_id) AS books FROM {_NAMED_BOOK_AUTHORS})
SELECT a.author_id AS author_a, b.author_id AS author_b,
       a.author_name AS name_a, b.author_name AS name_b, count(*) AS shared_books,
       count(*) / (min(a.books) + min(b.books) - count(*)) AS overlap
FROM credits a JOIN credits b ON a.sku = b.sku AND a.author_id < b.author_id GROUP BY ALL
"""

COAUTHOR_GROUPS = f"""
WITH RECURSIVE credits AS {_NAMED_BOOK_AUTHORS},
labels(author_id, group_id) USING KEY (author_id) AS (
    SELECT author_id, author_id FROM tac_gia WHERE trim(author_name, ' ') <> ''
    UNION ALL
    SELECT b.author_id, min(changed.group_id)
    FROM labels changed JOIN credits a USING (author_id) JOIN credits b USING (sku)
    JOIN recurring.labels known ON known.author_id = b.author_id
    WHERE changed.group_id < known.group_id GROUP BY b.author_id),
sizes AS (
    SELECT group_id, count(DISTINCT author_id) AS group_size, count(DISTINCT sku) AS group_books
    FROM labels LEFT JOIN credits USING (author_id) GROUP BY group_id)
SELECT author_id, group_id, group_size, group_books FROM labels JOIN sizes USING (group_id)
"""

CATEGORY_PRICE_INDEX = f"""
WITH crawls AS MATERIALIZED (
    SELECT feed_offset, timezone('UTC', msg_ts)::DATE AS day, sku, the_loai, gia_moi
    FROM {with_fields(BOOK_INSERTS, "full_document", ["sku", "the_loai", "gia_moi"])}
    WHERE sku IS NOT NULL AND gia_moi > 0),
categories AS (
    SELECT sku, first(the_loai ORDER BY feed_offset) AS the_loai FROM crawls GROUP BY sku),
prices AS (
    SELECT sku, crawl_day, last(gia_moi ORDER BY day, feed_offset) AS price,
           bool_or(day = crawl_day) AS is_crawled
    FROM crawls JOIN (SELECT DISTINCT day AS crawl_day FROM crawls) ON day <= crawl_day
    GROUP BY ALL),
compared AS (SELECT *, lag(price) OVER (PARTITION BY sku ORDER BY crawl_day) AS before FROM prices),
daily AS (
    SELECT the_loai, crawl_day, count(*) AS books, count(*) FILTER (is_crawled) AS crawled,
           count(*) FILTER (price <> before) AS repriced, geomean(price / before) AS factor
    FROM compared JOIN categories USING (sku) GROUP BY the_loai, crawl_day)
SELECT * EXCLUDE (factor),
       100 * product(coalesce(factor, 1)) OVER (PARTITION BY the_loai ORDER BY crawl_day)
           AS price_index
FROM daily
"""
