"""Run the streaming jobs over all data currently available in a folder of tables.

Each query writes to a scratch store and returns its output. To persist output and checkpoints, call
the jobs directly or use the command line.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfworks.functions.documents import field_text
from shelfworks.model import BOOKS, CHANGE_LOG, FEED, STAGING
from shelfworks.operators.frames import repartition_if_small
from shelfworks.operators.messages import decode
from shelfworks.sources.parquet import ParquetStore
from shelfworks.sources.scratch import new_scratch_path
from shelfworks.sources.topics import TopicFolder
from shelfworks.streaming import (
    capture,
    crawl_runs,
    first_seen,
    followups,
    health,
    loads,
    prices,
)
from shelfworks.streaming.flow import refresh_catalog
from shelfworks.streaming.runner import StreamRunner
from shelfworks.streaming.sync import sync_warehouse


def change_capture(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the collection snapshot, then change log inserts, and return the decoded messages."""
    topics = TopicFolder(spark, new_scratch_path(spark, "topics"))
    capture.capture_changes(
        ParquetStore(spark, folder), topics, StreamRunner.scratch(spark)
    )
    is_log_event = F.isnotnull("event_second")
    return decode(topics.read()).select(
        F.when(is_log_event, "tail").otherwise("snapshot").alias("origin"),
        F.when(is_log_event, F.col("feed_offset")).alias("event_seq"),
        "doc_id",
        "topic",
        field_text(F.col("full_document"), "sku").alias("sku"),
        "msg_value",
    )


def full_document_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Return the book collection's change events, enriching updates with the current document."""
    target = ParquetStore.scratch(spark)
    capture.enrich_updates(
        ParquetStore(spark, folder), target, StreamRunner.scratch(spark)
    )
    return target.read(capture.ENRICHED_EVENTS)


def feed_to_staging(spark: SparkSession, folder: str) -> DataFrame:
    """Convert the feed's inserted documents into typed staging rows."""
    staging = ParquetStore.scratch(spark)
    loads.stage_feed(
        ParquetStore(spark, folder).stream(FEED),
        staging,
        staging,
        StreamRunner.scratch(spark),
    )
    return staging.read(STAGING).withColumnRenamed("row_seq", "feed_offset")


def stream_insert_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate inserts, keeping the first message for each document."""
    target = ParquetStore.scratch(spark)
    first_seen.deduplicate_inserts(
        _read_repartitioned_feed(spark, folder), target, StreamRunner.scratch(spark)
    )
    return target.read(first_seen.UNIQUE_INSERTS)


def stream_new_books(spark: SparkSession, folder: str) -> DataFrame:
    """Return books that are not in the warehouse, using the first message for each SKU."""
    warehouse = ParquetStore(spark, folder)
    target = ParquetStore.scratch(spark)
    feed = _read_repartitioned_feed(spark, folder)
    first_seen.announce_new_books(feed, warehouse, target, StreamRunner.scratch(spark))
    return target.read(first_seen.NEW_BOOKS)


def stream_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return selling price changes in the feed, using the warehouse price as the baseline."""
    source = ParquetStore(spark, folder)
    target = ParquetStore.scratch(spark)
    prices.track_prices(
        source.stream(FEED), source, target, StreamRunner.scratch(spark)
    )
    return prices.read_price_changes(target)


def stream_feed_health(spark: SparkSession, folder: str) -> DataFrame:
    """Return hourly feed metrics: volume, malformed and ignored messages, and publish lag."""
    target = ParquetStore.scratch(spark)
    health.monitor_feed(
        _read_repartitioned_feed(spark, folder), target, StreamRunner.scratch(spark)
    )
    return health.read_latest_health_metrics(target)


def stream_crawl_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the change log's crawler runs with their time ranges, insert counts and SKU counts."""
    log = ParquetStore(spark, folder).stream(CHANGE_LOG)
    target = ParquetStore.scratch(spark)
    crawl_runs.track_crawl_runs(log, target, StreamRunner.scratch(spark))
    return crawl_runs.read_current_runs(target)


def stream_insert_followups(spark: SparkSession, folder: str) -> DataFrame:
    """Pair each insert with changes to the same document in the following 24 hours."""
    log = ParquetStore(spark, folder).stream(CHANGE_LOG)
    target = ParquetStore.scratch(spark)
    followups.track_followups(log, target, StreamRunner.scratch(spark))
    return target.read(followups.FOLLOWUPS)


def _read_repartitioned_feed(spark: SparkSession, folder: str) -> DataFrame:
    source = ParquetStore(spark, folder)
    return repartition_if_small(source.stream(FEED), size_of=source.read(FEED))
