"""Fix the stale prices, duplicate authors, incorrect foreign keys and small files left by appends.

Each rewrite creates a new table version, so the previous version stays current on failure.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfworks.functions.text import normal_name
from shelfworks.model import (
    AUTHOR_MAP,
    AUTHORS,
    BOOK_DIMENSIONS,
    BOOKS,
    BRIDGE,
    WAREHOUSE,
    Table,
)
from shelfworks.operators.frames import (
    last_per_key,
    nan_as_null,
    union_by_name,
    aggregate_by,
)
from shelfworks.operators.joins import absent, lookup, lookup_distinct
from shelfworks.plans.warehouse.dimensions import (
    add_members,
    to_book_rows,
    read_id_lookup,
    read_stored_members,
)
from shelfworks.plans.warehouse.outcomes import filter_within_length_limits
from shelfworks.sources.parquet import ParquetStore
from shelfworks.sources.scratch import materialize, scratch_scope

# Fields that can change between crawls of the same book.
UPDATABLE_FIELDS = ("gia_moi", "gia_cu", "giam_gia", "rating", "review_count")

MERGED_BOOKS = BOOKS.plus(action="string")
REPAIRED_BOOKS = BOOKS.plus(repaired_links="int")
MERGED_BRIDGE = BRIDGE.plus(merged_rows="bigint")


def upsert_books(staging_df: DataFrame, warehouse: ParquetStore) -> None:
    """Upsert each SKU's latest staging row into the book table.

    Existing books take the row's non-null ``UPDATABLE_FIELDS``. New books are inserted after any
    dimension members they need. ``action`` records 'inserted', 'updated' or 'unchanged'.
    """
    with scratch_scope(warehouse.spark):
        valid_df = nan_as_null(
            filter_within_length_limits(staging_df).dropna(subset="sku")
        )
        latest_df = materialize(last_per_key(valid_df, ["sku"], "row_seq"))
        stored_df = nan_as_null(warehouse.read(BOOKS))

        new_books_df = absent(latest_df, stored_df.select("sku"))
        add_members(new_books_df, warehouse, BOOK_DIMENSIONS)
        id_lookups = [
            read_id_lookup(warehouse, dimension) for dimension in BOOK_DIMENSIONS
        ]
        inserts_df = to_book_rows(new_books_df, id_lookups).withColumn(
            "action", F.lit("inserted")
        )
        warehouse.replace(
            MERGED_BOOKS,
            union_by_name([_apply_book_updates(stored_df, latest_df), inserts_df]),
        )


def merge_author_variants(warehouse: ParquetStore) -> None:
    """Merge authors whose names differ only in case, spacing or Unicode form into the lowest id.

    ``AUTHOR_MAP`` records each removed id and name variant, so later loads neither reuse the id
    nor reinsert the variant. The bridge's ``merged_rows`` counts the original rows merged into
    each pair. The author table is rewritten last, so bridge rows are never orphaned.
    """
    with scratch_scope(warehouse.spark):
        authors_df = warehouse.read(AUTHORS)
        normalized_name = normal_name(F.col("author_name")).alias("name")
        normalized_df = materialize(authors_df.select("*", normalized_name))
        canonical_ids_df = aggregate_by(
            normalized_df, ["name"], kept_id=F.min("author_id")
        )
        duplicates_df = lookup(
            normalized_df, canonical_ids_df, spread_by="author_id"
        ).filter("author_id <> kept_id")

        warehouse.create(AUTHOR_MAP)
        author_map_df = materialize(duplicates_df.drop("name"))
        warehouse.append(
            AUTHOR_MAP, absent(author_map_df, warehouse.read(AUTHOR_MAP, "author_id"))
        )
        id_map_df = author_map_df.drop("author_name")
        warehouse.replace(
            MERGED_BRIDGE, _remap_author_ids(warehouse.read(MERGED_BRIDGE), id_map_df)
        )
        warehouse.replace(AUTHORS, absent(authors_df, id_map_df.select("author_id")))


def repair_book_links(staging_df: DataFrame, warehouse: ParquetStore) -> None:
    """Repair supplier, publisher and category foreign keys that match none of the book's crawls.

    These occur when a loader restarts its ids at 1. Each is replaced with the id of the book's
    first non-null staged name that exists in the dimension, or left unchanged if there is none.
    ``repaired_links`` counts the replaced ids for each book.
    """
    with scratch_scope(warehouse.spark):
        books_df = warehouse.read(BOOKS)
        corrections_df = aggregate_by(
            _find_link_corrections(staging_df, warehouse),
            ["sku"],
            better=F.map_from_entries(
                F.collect_list(F.struct("dimension", "member_id"))
            ),
        )
        corrected_fks = {
            dim.link: F.coalesce(F.col("better")[dim.name], dim.link)
            for dim in BOOK_DIMENSIONS
        }
        repair_count = F.zeroifnull(F.array_size(F.map_keys("better")))
        column_updates = {**corrected_fks, "repaired_links": repair_count}
        repaired_df = books_df.join(corrections_df, "sku", "left").withColumns(
            column_updates
        )
        warehouse.replace(REPAIRED_BOOKS, repaired_df)


def compact_tables(
    store: ParquetStore, tables: Iterable[Table] = WAREHOUSE
) -> dict[str, int]:
    """Compact small files from continuous loads, sorting by key, and return row counts per table."""
    return {
        table.name: store.replace(table, store.read(table).orderBy(*table.key))
        for table in tables
        if store.has(table)
    }


def _find_link_corrections(staging_df: DataFrame, warehouse: ParquetStore) -> DataFrame:
    """Return the correct ``member_id`` for each ``sku`` and ``dimension`` with a wrong foreign key."""
    members_df = read_stored_members(warehouse, BOOK_DIMENSIONS)
    source_exprs = (f"{dim.source} AS {dim.name}" for dim in BOOK_DIMENSIONS)
    crawls_df = staging_df.selectExpr("sku", "row_seq", *source_exprs)
    staged_names_df = materialize(
        aggregate_by(
            crawls_df.unpivot(["sku", "row_seq"], None, "dimension", "member_name"),
            ["sku", "dimension", "member_name"],
            first_row_seq=F.min("row_seq"),
        )
    )
    fk_exprs = (f"{dim.link} AS {dim.name}" for dim in BOOK_DIMENSIONS)
    books_df = warehouse.read(BOOKS).selectExpr("sku", *fk_exprs)
    fk_df = books_df.unpivot("sku", None, "dimension", "member_id")
    valid_fk_df = lookup_distinct(
        lookup(fk_df, members_df, spread_by="sku", how="inner"),
        staged_names_df,
        "left_semi",
    )

    min_ids_df = aggregate_by(
        members_df.dropna(), ["dimension", "member_name"], member_id=F.min("member_id")
    )
    candidates_df = aggregate_by(
        lookup(staged_names_df, min_ids_df, spread_by="sku", how="inner"),
        ["sku", "dimension"],
        member_id=F.min_by("member_id", "first_row_seq"),
    )
    return absent(candidates_df, valid_fk_df.select("sku", "dimension"))


def _apply_book_updates(stored_df: DataFrame, latest_df: DataFrame) -> DataFrame:
    updates_df = latest_df.select("sku", F.struct(*UPDATABLE_FIELDS).alias("staged"))
    column_updates = {
        name: F.coalesce(f"staged.{name}", name) for name in UPDATABLE_FIELDS
    }
    is_unchanged = F.array(*column_updates.values()) == F.array(*UPDATABLE_FIELDS)
    action = F.when(is_unchanged, "unchanged").otherwise("updated")
    joined_df = stored_df.join(updates_df, "sku", "left")
    return joined_df.withColumns({**column_updates, "action": action}).drop("staged")


def _remap_author_ids(bridge_df: DataFrame, id_map_df: DataFrame) -> DataFrame:
    return aggregate_by(
        lookup(bridge_df, id_map_df, spread_by="sku"),
        ["sku", F.coalesce("kept_id", "author_id").alias("author_id")],
        merged_rows=F.expr("sum(coalesce(merged_rows, 1))"),
    )
