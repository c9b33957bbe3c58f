"""Change data capture (CDC): publish or enrich events from a collection and its change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfworks.model import (
    BOOK_COLLECTION,
    CHANGE_LOG,
    DOCUMENTS,
    TOPIC_PREFIX,
    Namespace,
    Table,
)
from shelfworks.operators.messages import (
    encode,
    encode_log,
    in_namespace,
    filter_inserts,
    topic_name,
)
from shelfworks.plans.changes.events import attach_documents, assign_snapshot_positions
from shelfworks.sources.files import SharedPath
from shelfworks.sources.parquet import ParquetStore
from shelfworks.sources.scratch import materialize, scratch_scope
from shelfworks.sources.topics import TopicFolder
from shelfworks.streaming.runner import StreamRunner, new_events

ENRICHED_EVENTS = Table(
    "enriched_events",
    {
        "event_seq": "bigint",
        "operation_type": "string",
        "doc_id": "string",
        "lookup": "string",
        "full_document": "string",
    },
    ("event_seq",),
)


def capture_changes(
    source: ParquetStore,
    topics: TopicFolder,
    run: StreamRunner,
    namespace: Namespace = BOOK_COLLECTION,
    prefix: str = TOPIC_PREFIX,
) -> StreamingQuery:
    """Publish a one-time snapshot of a collection as inserts, then stream its change log inserts.

    A document inserted while the snapshot was taken appears in both and is published twice.
    """
    snapshot_marker = SharedPath(source.spark, run.checkpoint) / "snapshot-published"
    if not snapshot_marker.exists():
        with scratch_scope(source.spark):
            messages = _build_snapshot_messages(
                source.read(DOCUMENTS), namespace, prefix
            )
            topics.publish(messages, "snapshot")
        snapshot_marker.make_folder()

    def publish_batch(inserts: DataFrame, batch: str) -> None:
        published_offsets = topics.read(topic_name(namespace, prefix)).select(
            "feed_offset"
        )
        topics.publish(
            encode_log(new_events(inserts, published_offsets), prefix), batch
        )

    log = source.stream(CHANGE_LOG).drop("update_description")
    return run.start_on_log(filter_inserts(log, namespace), publish_batch)


def enrich_updates(
    source: ParquetStore,
    target: ParquetStore,
    run: StreamRunner,
    namespace: Namespace = BOOK_COLLECTION,
) -> StreamingQuery:
    """Append a collection's events to ``ENRICHED_EVENTS``, joining updates to current documents."""
    target.create(ENRICHED_EVENTS)

    def enrich_batch(changes: DataFrame, batch: str) -> None:
        events = materialize(
            new_events(changes, target.read(ENRICHED_EVENTS, "event_seq"))
        )
        target.append(
            ENRICHED_EVENTS, attach_documents(events, source.read(DOCUMENTS)), batch
        )

    log = source.stream(CHANGE_LOG).filter(in_namespace(namespace))
    projected_events = log.select(
        "event_seq", "operation_type", "doc_id", "full_document"
    )
    return run.start_on_log(projected_events, enrich_batch)


def _build_snapshot_messages(
    documents: DataFrame, namespace: Namespace, prefix: str
) -> DataFrame:
    """Encode documents as insert events in document ID order, with a null cluster time."""
    ns = F.struct(
        F.lit(namespace.database).alias("db"), F.lit(namespace.collection).alias("coll")
    )
    events = assign_snapshot_positions(documents, "feed_offset").select(
        "feed_offset",
        F.lit("insert").alias("operation_type"),
        F.lit(None).cast("timestamp").alias("cluster_time"),
        ns.alias("ns"),
        "doc_id",
        F.col("doc_json").alias("full_document"),
    )
    resume_token = F.expr(
        "named_struct('_id', named_struct('$oid', doc_id), 'copyingData', true)"
    )
    return encode(events, resume_token, prefix)
