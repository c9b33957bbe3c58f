"""Sync the warehouse with the collection's change feed, including updates and deletes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfworks.model import (
    AUTHOR,
    BOOK_COLLECTION,
    BOOK_DIMENSIONS,
    BOOKS,
    BRIDGE,
    FEED,
    STAGING,
    WAREHOUSE,
    Namespace,
    Table,
)
from shelfworks.operators.conform import DEFAULT_CLEANING_RULES, CleaningRules, conform
from shelfworks.operators.constraints import check_lengths
from shelfworks.operators.frames import last_per_key, union_by_name
from shelfworks.operators.joins import absent, lookup, lookup_distinct
from shelfworks.operators.messages import in_namespace
from shelfworks.plans.changes.events import decode_for_routing, quarantine_malformed
from shelfworks.plans.warehouse.dimensions import (
    add_members,
    to_book_rows,
    to_bridge_rows,
    read_id_lookup,
)
from shelfworks.sources.parquet import ParquetStore
from shelfworks.sources.scratch import materialize
from shelfworks.sources.store import Store
from shelfworks.streaming.runner import StreamRunner

# Current state of non-deleted documents. ``row_seq`` is the feed offset of the latest write.
LIVE_DOCUMENTS = Table(
    "live_documents", {"doc_id": "string", **STAGING.columns}, ("doc_id",)
)


def sync_warehouse(
    feed: DataFrame,
    warehouse: ParquetStore,
    quarantine: Store,
    run: StreamRunner,
    namespace: Namespace = BOOK_COLLECTION,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> StreamingQuery:
    """Maintain one book row per SKU in the live documents and one bridge row per SKU and author.

    Each book takes its values from the most recently written document with that SKU. Dimensions
    are append-only. Malformed messages and documents that exceed column length limits are
    quarantined without changing the warehouse.

    Only the SKUs affected by a batch are recomputed. However, Parquet files are immutable, so each
    batch rewrites the books table, the bridge table and ``LIVE_DOCUMENTS``; keep batches large.
    """
    warehouse.create(*WAREHOUSE, LIVE_DOCUMENTS)

    def process_batch(messages: DataFrame, batch_id: str) -> None:
        routed = materialize(_decode_changes_and_malformed(messages, namespace, rules))
        quarantine_malformed(routed, quarantine, batch_id)
        quarantine.append(
            STAGING.rejects(), routed.filter("reason IS NOT NULL"), batch_id
        )
        changes = routed.filter("status = 'ok' AND reason IS NULL")
        _apply_changes(changes.select(*LIVE_DOCUMENTS.columns, "is_delete"), warehouse)

    return run.start_by_ranges(feed, process_batch, needs_order=True)


def _decode_changes_and_malformed(
    messages: DataFrame, namespace: Namespace, rules: CleaningRules
) -> DataFrame:
    """Return malformed messages, deletes and upserts, with ``reason`` set on rejected upserts."""
    operation = F.when(
        in_namespace(namespace) & F.isnotnull("doc_id"), F.col("operation_type")
    )
    decoded = decode_for_routing(
        messages, operation.isin("insert", "replace", "update")
    )
    flagged = decoded.withColumn("is_delete", operation == "delete")
    filtered = flagged.filter(
        "is_delete OR full_document IS NOT NULL OR status <> 'ok'"
    ).selectExpr(
        *FEED.columns,
        "status",
        "doc_id",
        "is_delete",
        "feed_offset AS row_seq",
        "full_document"
    )
    return check_lengths(conform(filtered, "full_document", rules=rules), STAGING)


def _apply_changes(changes: DataFrame, warehouse: ParquetStore) -> None:
    """Apply the latest change for each document and rebuild the affected books.

    ``LIVE_DOCUMENTS`` is written last so that a retried batch finds the same affected SKUs.
    """
    current_docs = warehouse.read(LIVE_DOCUMENTS)
    latest_changes = materialize(last_per_key(changes, ["doc_id"], "row_seq"))
    changed_ids = latest_changes.select("doc_id")
    upserts = latest_changes.filter("NOT is_delete")
    merged_docs = union_by_name([absent(current_docs, changed_ids), upserts])

    affected = union_by_name(
        [lookup_distinct(current_docs, changed_ids, "left_semi"), upserts]
    )
    skus = materialize(affected.select("sku").dropna().distinct())
    source_docs = materialize(
        lookup(merged_docs, skus, spread_by="doc_id", how="left_semi")
    )
    _rebuild_books(skus, source_docs, warehouse)
    warehouse.replace(LIVE_DOCUMENTS, merged_docs)


def _rebuild_books(
    skus: DataFrame, source_docs: DataFrame, warehouse: ParquetStore
) -> None:
    """Rebuild the book and bridge rows for ``skus`` from ``source_docs``.

    To preserve referential integrity, old bridge rows are deleted before the books are replaced
    and new ones are appended afterwards.
    """
    add_members(source_docs, warehouse)
    id_lookups = [read_id_lookup(warehouse, dimension) for dimension in BOOK_DIMENSIONS]
    books = to_book_rows(last_per_key(source_docs, ["sku"], "row_seq"), id_lookups)
    unaffected_pairs = lookup(
        warehouse.read(BRIDGE), skus, spread_by="author_id", how="left_anti"
    )
    warehouse.replace(BRIDGE, unaffected_pairs)
    warehouse.replace(
        BOOKS, union_by_name([absent(warehouse.read(BOOKS), skus), books])
    )
    warehouse.append(
        BRIDGE, to_bridge_rows(source_docs, read_id_lookup(warehouse, AUTHOR))
    )
