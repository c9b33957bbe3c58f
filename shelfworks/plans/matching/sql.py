"""DuckDB SQL equivalents of the rule-based matching queries."""

from shelfworks.operators.sql import (
    distinct_members,
    normalize_name,
    normalize_whitespace,
)

MEMBER_NAME_VARIANTS = f"""
WITH spellings AS (
    SELECT column_name, member_name AS spelling, staging_rows AS row_count, first_row_seq,
           {normalize_whitespace("replace(lower(strip_accents(member_name)), 'đ', 'd')")} AS folded
    FROM {distinct_members("cleaned_data")} WHERE member_name IS NOT NULL)
SELECT column_name, spelling, folded, row_count,
       first(spelling) OVER (variants ORDER BY row_count DESC, first_row_seq) AS preferred
FROM spellings WINDOW variants AS (PARTITION BY column_name, folded)
QUALIFY count(*) OVER variants > 1
"""

BOOK_EDITION_CLUSTERS = f"""
WITH RECURSIVE signed AS (
    SELECT DISTINCT sku, {normalize_name("ten_sach")} AS title, {normalize_name("ten_tac_gia")} AS author
    FROM cleaned_data WHERE sku <> '' AND title <> '' AND author <> ''),
labels(sku, cluster_sku) USING KEY (sku) AS (
    SELECT DISTINCT sku, sku FROM cleaned_data WHERE sku <> ''
    UNION ALL
    SELECT b.sku, min(changed.cluster_sku)
    FROM labels changed JOIN signed a USING (sku) JOIN signed b USING (title, author)
    JOIN recurring.labels known ON known.sku = b.sku
    WHERE changed.cluster_sku < known.cluster_sku GROUP BY b.sku)
SELECT sku, cluster_sku, count(*) OVER (PARTITION BY cluster_sku) AS cluster_size FROM labels
"""

SIMILAR_TITLE_PAIRS = r"""
WITH titles AS (
    SELECT sku, list_distinct(regexp_extract_all(lower(ten_sach), '[\p{L}\p{M}\p{Nd}]+')) AS words
    FROM sach),
postings AS (SELECT sku, len(words) AS size, unnest(words) AS word FROM titles)
SELECT a.sku AS sku_a, b.sku AS sku_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM postings a JOIN postings b ON a.word = b.word AND a.sku < b.sku
GROUP BY a.sku, b.sku, a.size, b.size HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
"""
