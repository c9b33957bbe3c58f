"""Warehouse queries over a folder of tables. The input is read-only; writes use scratch stores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfworks.model import (
    AUTHOR,
    BOOK_DIMENSIONS,
    BOOKS,
    BRIDGE,
    CATEGORY,
    FIXES,
    INCOMING_BOOKS,
    INCOMING_PAIRS,
    PUBLISHER,
    QUARANTINED,
    STAGING,
    SUPPLIER,
)
from shelfworks.operators.frames import union_by_name, aggregate_by
from shelfworks.operators.joins import absent, lookup
from shelfworks.plans.warehouse import (
    dimensions,
    handed_in,
    maintenance,
    outcomes,
    replay,
)
from shelfworks.sources.parquet import ParquetStore, read_table, read_tables


def incremental_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load incoming books and return each row's outcome with the post-load values for its SKU."""
    warehouse = ParquetStore.scratch(spark, base=ParquetStore(spark, folder))
    outcomes_df = handed_in.load_books(
        warehouse.read(INCOMING_BOOKS), warehouse, quarantine=warehouse
    )
    books_df = warehouse.read(BOOKS, "sku", "ten_sach", "gia_moi", "gia_cu")
    return lookup(outcomes_df, books_df, spread_by="row_no")


def incremental_load_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Load incoming book-author pairs and return their outcomes and post-load bridge row counts."""
    warehouse = ParquetStore.scratch(spark, base=ParquetStore(spark, folder))
    outcomes_df = handed_in.load_pairs(
        warehouse.read(INCOMING_PAIRS), warehouse, quarantine=warehouse
    )
    pair_counts_df = aggregate_by(
        warehouse.read(BRIDGE), BRIDGE.key, rows_after=F.count("*")
    )
    return outcomes_df.join(pair_counts_df, list(BRIDGE.key), "left").fillna(
        0, "rows_after"
    )


def load_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """Preview the next load's outcome for each staging row."""
    store = ParquetStore(spark, folder)
    return outcomes.preview_load(store.read(STAGING), store)


def key_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Look up each staging row's surrogate keys and flag new books and book-author pairs."""
    store = ParquetStore(spark, folder)
    return outcomes.resolve_keys(store.read(STAGING), store)


def anti_join_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return staged names and SKUs missing from the warehouse, before validation."""
    store = ParquetStore(spark, folder)
    return outcomes.find_missing_keys(store.read(STAGING), store)


def anti_join_composite(spark: SparkSession, folder: str) -> DataFrame:
    """Return incoming book-author pairs missing from the bridge table, before validation."""
    incoming_df, bridge_df = read_tables(spark, folder, INCOMING_PAIRS, BRIDGE)
    return absent(aggregate_by(incoming_df, BRIDGE.key, copies=F.count("*")), bridge_df)


def distinct_members(spark: SparkSession, folder: str) -> DataFrame:
    """Return each staged author, supplier, publisher and category with its first row and count."""
    return dimensions.distinct_members(read_table(spark, folder, STAGING))


def surrogate_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return the surrogate key the next load would assign each new member, with its first row."""
    store = ParquetStore(spark, folder)
    members_df = dimensions.new_members(
        outcomes.filter_within_length_limits(store.read(STAGING)), store
    )
    return members_df.select("dimension", "member_id", "member_name", "first_row_seq")


def dim_author(spark: SparkSession, folder: str) -> DataFrame:
    """Build the author dimension from all staging rows, with dense IDs in first-seen order."""
    members_df = dimensions.build_members(read_table(spark, folder, STAGING), [AUTHOR])
    return members_df.selectExpr(
        "member_id AS author_id", "member_name AS author_name", "first_row_seq"
    )


def dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Build the supplier dimension from all staging rows."""
    return dimensions.build_dimension(read_table(spark, folder, STAGING), SUPPLIER)


def dim_publisher(spark: SparkSession, folder: str) -> DataFrame:
    """Build the publisher dimension from all staging rows."""
    return dimensions.build_dimension(read_table(spark, folder, STAGING), PUBLISHER)


def dim_category(spark: SparkSession, folder: str) -> DataFrame:
    """Build the category dimension from all staging rows."""
    return dimensions.build_dimension(read_table(spark, folder, STAGING), CATEGORY)


def dim_supplier_publisher_category(spark: SparkSession, folder: str) -> DataFrame:
    """Build the three book dimensions in a single pass, with each member's first row."""
    members_df = dimensions.build_members(
        read_table(spark, folder, STAGING), BOOK_DIMENSIONS
    )
    return members_df.select("dimension", "member_id", "member_name", "first_row_seq")


def book_table(spark: SparkSession, folder: str) -> DataFrame:
    """Map each staging row to an unvalidated book row with surrogate keys for its dimensions."""
    return dimensions.build_books(read_table(spark, folder, STAGING))


def book_author_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Build an unvalidated bridge from distinct pairs of non-null SKU and generated author ID."""
    return dimensions.build_bridge(read_table(spark, folder, STAGING))


def author_split_bridge(spark: SparkSession, folder: str) -> DataFrame:
    """Build a many-to-many bridge table by splitting author lists into individual authors."""
    return dimensions.build_split_bridge(read_table(spark, folder, STAGING))


def book_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the latest staged prices and ratings into a copy of the book table."""
    warehouse = ParquetStore.scratch(spark, base=ParquetStore(spark, folder))
    maintenance.upsert_books(warehouse.read(STAGING), warehouse)
    columns = ("sku", "ten_sach", *maintenance.UPDATABLE_FIELDS, "action")
    return warehouse.read(maintenance.MERGED_BOOKS, *columns)


def author_variant_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge author spelling variants in a warehouse copy and return one row per bridge pair."""
    warehouse = ParquetStore.scratch(spark, base=ParquetStore(spark, folder))
    maintenance.merge_author_variants(warehouse)
    bridge_df = warehouse.read(maintenance.MERGED_BRIDGE)
    enriched_df = dimensions.with_names(bridge_df, warehouse, AUTHOR, spread_by="sku")
    return enriched_df.select("sku", "author_id", "author_name", "merged_rows")


def book_link_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Return a copy of the book table, repairing foreign keys that match no crawl of the book."""
    warehouse = ParquetStore.scratch(spark, base=ParquetStore(spark, folder))
    maintenance.repair_book_links(warehouse.read(STAGING), warehouse)
    return warehouse.read(
        maintenance.REPAIRED_BOOKS, "sku", *BOOKS.parents, "repaired_links"
    )
