"""Data quality checks and audits over a folder of Parquet tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfworks.model import (
    BOOKS,
    BRIDGE,
    CHANGE_LOG,
    DOCUMENTS,
    FEED,
    INCOMING_BOOKS,
    INCOMING_PAIRS,
    STAGING,
)
from shelfworks.operators.constraints import read_parent_keys
from shelfworks.operators.frames import union_by_name
from shelfworks.plans.quality import flow_audits, screening, warehouse_audits
from shelfworks.plans.warehouse.outcomes import (
    select_collated_winners,
    read_stored_skus,
)
from shelfworks.session import run_concurrently
from shelfworks.sources.parquet import ParquetStore, read_table, read_tables


def check_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the primary keys of incoming bridge rows and books; one row per violating key."""
    source = ParquetStore(spark, folder)
    target = ParquetStore.scratch(spark)
    checks = [
        partial(screening.screen_key, source.read(table), table, key, target)
        for table, key in ((INCOMING_PAIRS, BRIDGE.key), (INCOMING_BOOKS, BOOKS.key))
    ]
    return union_by_name(run_concurrently(spark, checks))


def check_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the foreign keys of incoming books and bridge rows; one row per orphaned value.

    A bridge row may reference an incoming book, since books are loaded first.
    """
    source = ParquetStore(spark, folder)
    target = ParquetStore.scratch(spark)
    skus = union_by_name(
        [source.read(BOOKS, "sku"), source.read(INCOMING_BOOKS, "sku")]
    ).distinct()
    parents_by_table = {
        INCOMING_BOOKS: read_parent_keys(source, BOOKS),
        INCOMING_PAIRS: {**read_parent_keys(source, BRIDGE), "sku": skus},
    }
    checks = [
        partial(screening.screen_parents, source.read(table), table, parents, target)
        for table, parents in parents_by_table.items()
    ]
    return union_by_name(run_concurrently(spark, checks))


def check_length(spark: SparkSession, folder: str) -> DataFrame:
    """Validate text lengths in staging and incoming books; one row per value over the limit."""
    source = ParquetStore(spark, folder)
    target = ParquetStore.scratch(spark)
    checks = [
        partial(screening.screen_lengths, source.read(table), table, target)
        for table in (STAGING, INCOMING_BOOKS)
    ]
    return union_by_name(run_concurrently(spark, checks))


def check_key_collation(spark: SparkSession, folder: str) -> DataFrame:
    """Report SKUs that collide when collation ignores case and trailing spaces, and which is kept."""
    store = ParquetStore(spark, folder)
    sku_variants = select_collated_winners(store.read(STAGING), read_stored_skus(store))
    return sku_variants.filter("spellings > 1").select(
        "sku", "folded_sku", "spellings", "is_stored", "staging_rows", "winner_sku"
    )


def check_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Report staging rows whose selling price, list price and discount are inconsistent."""
    return screening.find_price_violations(read_table(spark, folder, STAGING))


def warehouse_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate or unused dimension members, books without authors and broken foreign keys."""
    return warehouse_audits.audit_integrity(ParquetStore(spark, folder))


def id_drift_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report where ids restarting at 1 would collide with stored ids or reference the wrong member."""
    store = ParquetStore(spark, folder)
    return warehouse_audits.audit_id_drift(store.read(STAGING), store)


def stale_book_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report stored book values that differ from the SKU's latest staging row."""
    store = ParquetStore(spark, folder)
    return warehouse_audits.find_stale_values(store.read(STAGING), store)


def sku_stage_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile SKUs across the collection, feed, staging and warehouse."""
    return flow_audits.reconcile_skus(
        *read_tables(spark, folder, DOCUMENTS, FEED, STAGING, BOOKS)
    )


def missed_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report documents with update, replace or delete events that insert-only CDC dropped."""
    return flow_audits.find_missed_changes(
        *read_tables(spark, folder, CHANGE_LOG, DOCUMENTS, BOOKS)
    )


def withdrawn_book_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report warehouse books whose SKU no longer appears in any source document."""
    return flow_audits.find_withdrawn_books(
        *read_tables(spark, folder, CHANGE_LOG, DOCUMENTS, BOOKS)
    )
