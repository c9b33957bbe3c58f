"""Test each report and audit against hand-calculated results for a small synthetic shop dataset."""

from datetime import timedelta

import pytest

from shelfworks import model
from shelfworks.queries import QUERIES
from tests.awkward_tables import write_empty_tables
from tests.builders import START_TIME, make_insert_message, make_change_log_row
from tests.support import collect_sorted_rows, write_table

BOOK_COLUMNS = "sku tl_id nxb_id ncc_id gia_moi gia_cu rating review_count nam_xb trong_luong".split()
CRAWL_COLUMNS = "row_seq sku ten_tac_gia gia_moi gia_cu giam_gia".split()


def at(minutes):
    return START_TIME.replace(tzinfo=None) + timedelta(minutes=minutes)


def roughly(value):
    return pytest.approx(value) if type(value) in (int, float) else value


def crawled(offset, day, sku, price):
    message = make_insert_message(offset, sku=sku, the_loai="Thơ", gia_moi=price)
    return {**message, "msg_ts": START_TIME + timedelta(days=day)}


TABLES = {
    model.AUTHORS: [(1, "An"), (2, "Chi"), (3, "An"), (4, " ")],
    model.CATEGORIES: [(1, "Thơ")],
    model.PUBLISHERS: [(1, "Biển")],
    model.SUPPLIERS: [(1, "Mai"), (2, "Sen")],
    model.BOOKS: [
        dict(zip(BOOK_COLUMNS, ("a", 1, 1, 1, 80, 100, 4, 10, "2020", "0,35 kg"))),
        dict(zip(BOOK_COLUMNS, ("b", 1, 1, 1, 150, 200, 5, 30, "03/2021", "200 GR"))),
        dict(zip(BOOK_COLUMNS, ("c", 1, 1, 2, 100, 100, 3, 0, "2021", "nặng"))),
        {"sku": "d", "nxb_id": 9, "kich_thuoc": "20,5 x 14 cm"},
    ],
    model.BRIDGE: [("a", 1), ("a", 2), ("b", 1), ("c", 4)],
    model.STAGING: [
        dict(zip(CRAWL_COLUMNS, (1, "a", "Chi", 80, 100, 20))),
        dict(zip(CRAWL_COLUMNS, (2, "a", "Chi", 90, 100, 50))),
        dict(zip(CRAWL_COLUMNS, (3, "a", "An", 120, 100, None))),
        dict(zip(CRAWL_COLUMNS, (4, "A ", "Hà", 0, None, None))),
    ],
    model.DOCUMENTS: [(f"d{sku}", f'{{"sku": "{sku}"}}') for sku in "abcx"],
    model.CHANGE_LOG: [
        make_change_log_row(1, "delete", "da", minutes=1),
        make_change_log_row(2, "replace", "dx", {"sku": "a"}, minutes=2),
        make_change_log_row(3, "delete", "db", minutes=3),
        make_change_log_row(4, "insert", "db", {"sku": "y"}, minutes=4),
        make_change_log_row(5, "update", "dc", {"sku": "z"}, minutes=5),
    ],
    model.FEED: [
        crawled(1, 0, "a", 100),
        crawled(2, 0, "b", 10),
        crawled(3, 1, "a", 50),
        crawled(4, 1, "a", 400),
        crawled(5, 1, "n", 7),
    ],
}

# Query name -> (columns to compare with an optional where clause, expected rows).
EXAMPLES = {
    "catalog_export": (
        "sku ten_nxb authors author_count",
        [("a", "Biển", "An | Chi", 2), ("b", "Biển", "An", 1), ("c", "Biển", " ", 1)]
        + [("d", None, None, 0)],
    ),
    "book_attribute_parse": (
        "sku pub_year weight_g height_cm width_cm",
        [
            ("a", 2020, 350, None, None),
            ("b", 2021, 200, None, None),
            ("c", 2021, None, None, None),
        ]
        + [("d", None, None, 20.5, 14)],
    ),
    "catalog_rollup": (
        "level books avg_price reviews weighted_rating where level = 'total' OR tl_id = 1",
        [("category", 3, 110, 40, 4.75), ("publisher", 3, 110, 40, 4.75)]
        + [("total", 4, 110, 40, 4.75)],
    ),
    "top_books_per_category": (
        "book_rank sku ten_the_loai",
        [(1, "b", "Thơ"), (2, "a", "Thơ")],
    ),
    "publisher_year_trend": (
        "pub_year books median_price previous_books growth books_to_date",
        [(2020, 1, 100, 0, None, 1), (2021, 2, 150, 1, 1, 3)],
    ),
    "supplier_category_share": (
        "ten_ncc books share share_rank concentration",
        [("Mai", 2, 2 / 3, 1, 5 / 9), ("Sen", 1, 1 / 3, 2, 5 / 9)],
    ),
    "discount_bands": (
        "band books avg_saving avg_rating median_reviews",
        [(0, 1, 0, None, 0), (20, 2, 35, 4.5, 20)],
    ),
    "author_summary": (
        "author_id books reviews avg_price top_sku",
        [
            (1, 2, 40, 115, "b"),
            (2, 1, 10, 80, "a"),
            (3, 0, 0, None, None),
            (4, 1, 0, 100, "c"),
        ],
    ),
    "coauthor_pairs": ("name_a name_b shared_books overlap", [("An", "Chi", 1, 0.5)]),
    "coauthor_groups": ("*", [(1, 1, 2, 2), (2, 1, 2, 2), (3, 3, 1, 0)]),
    "category_price_index": (
        "books crawled repriced price_index",
        [(2, 2, 0, 100), (3, 2, 1, 200)],
    ),
    "book_golden_record": (
        "sku ten_tac_gia gia_moi giam_gia crawls price_row_seq",
        [("A ", "Hà", None, None, 1, None), ("a", "Chi", 90, 50, 3, 2)],
    ),
    "warehouse_integrity_audit": (
        "finding row_key",
        [("no_author", "d"), ("null_link", "d"), ("orphan", "d")]
        + [("repeated_name", "3"), ("unused_member", "3")],
    ),
    "id_drift_audit": (
        "fresh_id member_name stored_id verdict where dimension = 'tac_gia'",
        [
            (1, "Chi", 2, "wrong_member"),
            (2, "An", 1, "wrong_member"),
            (3, "Hà", None, "collision"),
        ],
    ),
    "stale_book_audit": (
        "sku column_name row_seq stored_number staged_number where column_name LIKE 'gia%'",
        [("a", "gia_moi", 3, 80, 120)],
    ),
    "sku_stage_reconcile": (
        "sku documents messages staging_rows furthest_stage where sku NOT IN ('b', 'c', 'd')",
        [("A ", 0, 0, 1, "staging"), ("a", 1, 3, 3, "warehouse")]
        + [("n", 0, 1, 0, "feed"), ("x", 1, 0, 0, "collection")],
    ),
    "missed_change_audit": (
        "sku updates replaces deletes last_operation in_warehouse",
        [("a", 0, 0, 1, "delete", True), ("b", 0, 0, 1, "insert", True)]
        + [("c", 1, 0, 0, "update", True), ("x", 0, 1, 0, "replace", False)],
    ),
    "withdrawn_book_audit": (
        "sku documents withdrawn_at",
        [("b", 1, at(3)), ("c", 1, at(5))],
    ),
    "check_prices": (
        "row_seq rule",
        [(2, "discount_mismatch"), (3, "above_list"), (4, "not_positive")],
    ),
    "check_key_collation": (
        "sku staging_rows winner_sku",
        [("A ", 1, "a"), ("a", 3, "a")],
    ),
    "sku_conflicts": ("*", [("a", 3, 1, 3, 3, "gia_moi,giam_gia,ten_tac_gia")]),
}


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("shop")
    write_empty_tables(data_dir)
    for table, rows in TABLES.items():
        write_table(data_dir, table, rows)
    return str(data_dir)


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(spark, shop, name):
    selection, expected = EXAMPLES[name]
    columns, _, condition = selection.partition(" where ")
    actual = collect_sorted_rows(
        QUERIES[name](spark, shop).filter(condition or "true").select(*columns.split())
    )
    assert actual == [tuple(map(roughly, row)) for row in expected]
