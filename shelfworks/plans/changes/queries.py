"""Entry points for batch jobs that read the change log and feed from a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfworks.model import CHANGE_LOG, DOCUMENTS, FEED
from shelfworks.operators.frames import union_by_name, repartition_if_small
from shelfworks.operators.messages import book_inserts, decode, in_namespace
from shelfworks.plans.changes import events
from shelfworks.plans.changes.replica import Replica
from shelfworks.sources.parquet import ParquetStore, read_table, read_tables
from shelfworks.sources.scratch import new_scratch_path
from shelfworks.sources.topics import TopicFolder


def envelope_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the feed into a typed event table; malformed messages keep only offset and status."""
    store = ParquetStore.scratch(spark)
    events.store_events(
        read_table(spark, folder, FEED), store, quarantine=store, batch="feed"
    )
    malformed = store.read(events.MALFORMED_MESSAGES).selectExpr(
        "feed_offset", "reason AS status"
    )
    return union_by_name([store.read(events.EVENTS), malformed])


def change_feed_source(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's events for the book collection, across all operation types."""
    decoded = decode(repartition_if_small(read_table(spark, folder, FEED))).filter(
        in_namespace()
    )
    return decoded.select("feed_offset", "operation_type", "doc_id", "event_second")


def insert_only_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the feed's inserts into the book collection, the only events passed downstream."""
    return book_inserts(repartition_if_small(read_table(spark, folder, FEED)), ["sku"])


def topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the change log to one topic per namespace, then read back and decode the messages."""
    topics = TopicFolder(spark, new_scratch_path(spark, "topics"))
    events.publish_log(read_table(spark, folder, CHANGE_LOG), topics, batch="log")
    return decode(topics.read()).selectExpr(
        "feed_offset AS event_seq",
        "topic",
        "msg_key",
        "msg_value",
        "operation_type",
        "doc_id",
    )


def snapshot_then_tail(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the initial snapshot with change log inserts, deduplicating by document id."""
    return events.merge_snapshot_and_inserts(
        *read_tables(spark, folder, DOCUMENTS, CHANGE_LOG)
    )


def change_log_apply(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the change log to the initial snapshot and return the collection's current state."""
    fields = ("sku", "ten_sach", "gia_moi", "giam_gia", "review_count", "mo_ta")
    replica = Replica(ParquetStore.scratch(spark), fields)
    replica.apply(*read_tables(spark, folder, CHANGE_LOG, DOCUMENTS))
    return replica.documents()
