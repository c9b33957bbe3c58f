"""Kafka source and sink for the feed. Both require Spark's ``spark-sql-kafka`` package."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfworks.model import MESSAGES_PER_BATCH

_POSITION_HEADER = "feed_offset"
_MAX_PARTITIONS = 10_000


def read_feed(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    batch_size: int = MESSAGES_PER_BATCH,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Stream a topic in the feed schema, with up to ``batch_size`` messages per micro-batch."""
    reader_options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        "maxOffsetsPerTrigger": batch_size,
        "minPartitions": spark.sparkContext.defaultParallelism,
        **(options or {}),
    }
    return from_records(
        spark.readStream.format("kafka").options(**reader_options).load()
    )


def write_messages(
    messages_df: DataFrame, bootstrap_servers: str, order_per_key: bool = False
) -> None:
    """Publish a bounded batch of messages to their topics in order, with at-least-once delivery."""
    records_df = to_records(messages_df, order_per_key)
    records_df.write.format("kafka").option(
        "kafka.bootstrap.servers", bootstrap_servers
    ).save()


def to_records(messages_df: DataFrame, order_per_key: bool = False) -> DataFrame:
    """Convert feed messages to Kafka records, storing ``feed_offset`` in a header.

    Kafka guarantees ordering only per producer and partition, so each topic is written by a single
    task. With ``order_per_key``, tasks write in parallel and each key has a single producer.
    Messages without a key are then unordered.
    """
    offset_expr = "CAST(string(feed_offset) AS binary)"
    headers = f"array(named_struct('key', '{_POSITION_HEADER}', 'value', {offset_expr})) AS headers"
    partition_keys = (
        [F.expr("coalesce(msg_key, string(feed_offset))")] if order_per_key else []
    )
    sorted_df = messages_df.repartition("topic", *partition_keys).sortWithinPartitions(
        "feed_offset"
    )
    return sorted_df.selectExpr(
        "topic", "msg_key AS key", "msg_value AS value", headers
    )


def from_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to feed messages.

    Records from other producers have no offset header. Their ``feed_offset`` is derived from the
    Kafka offset and partition, so it is unique and preserves order within each partition.
    """
    header_value = (
        f"get(filter(headers, header -> header.key = '{_POSITION_HEADER}'), 0).value"
    )
    fallback_offset = f"offset * {_MAX_PARTITIONS} + partition"
    return records_df.selectExpr(
        f"coalesce(try_cast(string({header_value}) AS bigint), {fallback_offset}) AS feed_offset",
        "timestamp AS msg_ts",
        "topic",
        "string(key) AS msg_key",
        "string(value) AS msg_value",
    )
