"""End-to-end pipeline: collection to topic, topic to staging, staging to warehouse."""

from collections import Counter

from shelfworks.model import (
    BOOK_COLLECTION,
    STAGING,
    TOPIC_PREFIX,
    WAREHOUSE,
    Namespace,
)
from shelfworks.operators.conform import DEFAULT_CLEANING_RULES, CleaningRules
from shelfworks.operators.messages import topic_name
from shelfworks.plans.warehouse.load import WarehouseLoader, load_warehouse
from shelfworks.sources.parquet import ParquetStore
from shelfworks.sources.store import Store
from shelfworks.sources.topics import TopicFolder
from shelfworks.streaming.capture import capture_changes
from shelfworks.streaming.loads import load_staging_stream, stage_feed
from shelfworks.streaming.runner import StreamRunner


def refresh_catalog(
    source: ParquetStore,
    topics: TopicFolder,
    staging: Store,
    loader: WarehouseLoader,
    checkpoint: str,
    namespace: Namespace = BOOK_COLLECTION,
    prefix: str = TOPIC_PREFIX,
    rules: CleaningRules = DEFAULT_CLEANING_RULES,
    batch_size: int | None = None,
) -> dict[str, int]:
    """Run capture, staging and load in order, and return inserted row counts per warehouse table.

    Each stage reads the previous stage's output and resumes from its own checkpoint, so this can be
    scheduled or retried after a failure at any point. A database-backed staging table cannot be
    streamed and is read in full instead.
    """

    def create_runner(stage: str) -> StreamRunner:
        return StreamRunner(f"{checkpoint}/{stage}", batch_size=batch_size)

    capture_changes(source, topics, create_runner("capture"), namespace, prefix)
    feed = topics.stream(topic_name(namespace, prefix))
    stage_feed(
        feed, staging, loader.quarantine, create_runner("staging"), namespace, rules
    )
    if not isinstance(staging, ParquetStore):
        return load_warehouse(staging, loader)
    inserted_counts: Counter[str] = Counter()
    load_staging_stream(
        staging.stream(STAGING), loader, create_runner("load"), inserted_counts.update
    )
    return {table.name: inserted_counts[table.name] for table in WAREHOUSE}
