"""Streaming loads: feed to staging, staging to warehouse, and feed directly to warehouse."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfworks.model import (
    MESSAGES_PER_BATCH,
    BOOK_COLLECTION,
    FEED,
    STAGING,
    Namespace,
)
from shelfworks.operators.conform import DEFAULT_CLEANING_RULES, CleaningRules, conform
from shelfworks.operators.constraints import check_lengths
from shelfworks.operators.messages import is_insert_into
from shelfworks.plans.changes.events import decode_for_routing, quarantine_malformed
from shelfworks.plans.warehouse.load import WarehouseLoader
from shelfworks.session import run_concurrently
from shelfworks.sources.scratch import materialize
from shelfworks.sources.store import Store
from shelfworks.streaming.runner import StreamRunner


def stage_feed(
    feed: DataFrame,
    staging: Store,
    quarantine: Store,
    run: StreamRunner,
    namespace: Namespace = BOOK_COLLECTION,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> StreamingQuery:
    """Append each inserted document to staging, using its message offset as ``row_seq``.

    Malformed messages and rows that exceed column length limits are quarantined without failing
    the job.
    """
    staging.create(STAGING)

    def stage_batch(messages: DataFrame, batch: str) -> None:
        def quarantine_rejects(rejected_rows: DataFrame) -> None:
            write_tasks = [
                lambda: quarantine_malformed(rejected_rows, quarantine, batch),
                lambda: quarantine.append(
                    STAGING.rejects(), rejected_rows.filter("status = 'ok'"), batch
                ),
            ]
            run_concurrently(staging.spark, write_tasks)

        rows = check_lengths(
            _decode_inserts_and_malformed(messages, namespace, rules), STAGING, F.length
        )
        validated_rows = rows.withColumn(
            "reason", F.expr("IF(status = 'ok', reason, status)")
        )
        staging.append_accepted(STAGING, validated_rows, quarantine_rejects, batch)

    return run.start_by_ranges(feed, stage_batch)


def stage_feed_in_batches(
    feed: DataFrame,
    staging: Store,
    quarantine: Store,
    run: StreamRunner,
    batch_size: int = MESSAGES_PER_BATCH,
) -> StreamingQuery:
    """Run ``stage_feed`` in separately committed ranges of ``batch_size`` messages."""
    return stage_feed(feed, staging, quarantine, replace(run, batch_size=batch_size))


def load_staging_stream(
    staging_stream: DataFrame,
    loader: WarehouseLoader,
    run: StreamRunner,
    on_batch_loaded: Callable[[dict[str, int]], object] = dict,
) -> StreamingQuery:
    """Load each staging row into the warehouse exactly once.

    ``on_batch_loaded`` receives each batch's inserted row counts per table. If rows arrive in order,
    the result matches a single full load.
    """
    loader.create_tables()

    def load_batch(batch_df: DataFrame, _: str) -> None:
        # Materialize to allow column pruning; a micro-batch reads all its columns on every use.
        on_batch_loaded(loader.load(materialize(batch_df)))

    return run.start_by_ranges(staging_stream, load_batch, "row_seq")


def load_feed(
    feed: DataFrame,
    loader: WarehouseLoader,
    run: StreamRunner,
    namespace: Namespace = BOOK_COLLECTION,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
) -> StreamingQuery:
    """Load each inserted document directly into the warehouse, bypassing the staging table."""
    loader.create_tables()

    def load_batch(messages: DataFrame, batch: str) -> None:
        decoded_rows = materialize(
            _decode_inserts_and_malformed(messages, namespace, rules)
        )
        quarantine_malformed(decoded_rows, loader.quarantine, batch)
        loader.load(decoded_rows.filter("status = 'ok'").select(*STAGING.columns))

    return run.start_by_ranges(feed, load_batch, needs_order=True)


def _decode_inserts_and_malformed(
    messages: DataFrame, namespace: Namespace, rules: CleaningRules
) -> DataFrame:
    """Return book inserts as staging rows along with malformed messages, decoding only once."""
    decoded_messages = decode_for_routing(messages, is_insert_into(namespace))
    inserts_and_malformed = decoded_messages.filter(
        "full_document IS NOT NULL OR status <> 'ok'"
    )
    documents = inserts_and_malformed.selectExpr(
        *FEED.columns, "status", "feed_offset AS row_seq", "full_document"
    )
    return conform(documents, "full_document", rules=rules)
