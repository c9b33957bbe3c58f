"""Conversions between the change log, published messages and event tables."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfworks.model import (
    BOOK_COLLECTION,
    FEED,
    SNAPSHOT_ORIGIN,
    TOPIC_PREFIX,
    Namespace,
    Table,
)
from shelfworks.operators.frames import (
    union_by_name,
    aggregate_by,
    repartition_if_small,
)
from shelfworks.operators.joins import lookup, lookup_distinct
from shelfworks.operators.messages import (
    snapshot_first_order,
    decode,
    union_snapshot_and_inserts,
    deduplicate_events,
    encode_log,
    filter_inserts,
)
from shelfworks.operators.ordering import number_rows
from shelfworks.sources.store import Store
from shelfworks.sources.topics import TopicFolder

EVENTS = Table(
    "feed_events",
    {
        "feed_offset": "bigint",
        "status": "string",
        "operation_type": "string",
        "ns_db": "string",
        "ns_coll": "string",
        "doc_id": "string",
        "event_time": "timestamp",
        "has_document": "boolean",
        "full_document": "string",
    },
    ("feed_offset",),
)
MALFORMED_MESSAGES = FEED.rejects()


def store_events(
    messages: DataFrame, target: Store, quarantine: Store, batch: str
) -> None:
    """Append decoded events to ``EVENTS`` and quarantine malformed messages."""
    columns = {
        "ns_db": F.col("ns.db"),
        "ns_coll": F.col("ns.coll"),
        "has_document": F.isnotnull("full_document"),
        "reason": F.expr("nullif(status, 'ok')"),
    }
    decoded = (
        decode_for_routing(messages).withColumns(columns).drop("ns", "event_second")
    )
    write_rejects = partial(quarantine.append, MALFORMED_MESSAGES, batch=batch)
    target.append_accepted(EVENTS, decoded, write_rejects, batch)


def decode_for_routing(
    messages: DataFrame, document_filter: Column | None = None
) -> DataFrame:
    """Decode messages, keeping the raw key and value only for those that will be quarantined."""
    raw_cols = {
        name: F.expr(f"IF(status = 'ok', NULL, {name})")
        for name in ("msg_key", "msg_value")
    }
    return decode(repartition_if_small(messages), document_filter).withColumns(raw_cols)


def quarantine_malformed(decoded: DataFrame, quarantine: Store, batch: str) -> None:
    """Quarantine the raw malformed messages, with their status as the rejection reason."""
    malformed = decoded.filter("status <> 'ok'").withColumn("reason", F.col("status"))
    quarantine.append(MALFORMED_MESSAGES, malformed, batch)


def publish_log(
    change_log: DataFrame, topics: TopicFolder, batch: str, prefix: str = TOPIC_PREFIX
) -> None:
    """Publish deduplicated events to their namespace's topic, skipping those with no database."""
    events = deduplicate_events(
        change_log.filter("ns.db IS NOT NULL").drop("update_description")
    )
    topics.publish(encode_log(events, prefix), batch)


def assign_snapshot_positions(snapshot: DataFrame, output_col: str) -> DataFrame:
    """Assign positions to snapshot documents in ``doc_id`` order, before all change log events.

    Only the ids are sorted and numbered.
    """
    ranks = number_rows(snapshot.select("doc_id"), ["doc_id"], output_col)
    positions = ranks.withColumn(output_col, F.col(output_col) + SNAPSHOT_ORIGIN)
    return lookup_distinct(repartition_if_small(snapshot), positions, "inner")


def merge_snapshot_and_inserts(
    snapshot: DataFrame, change_log: DataFrame, namespace: Namespace = BOOK_COLLECTION
) -> DataFrame:
    """Merge the initial snapshot and later inserts into one row per document.

    The snapshot's JSON takes precedence, then that of the earliest insert. Inserts are counted in
    a separate aggregation so that the JSON is shuffled only once.
    """
    inserts = filter_inserts(change_log, namespace).dropna(subset="doc_id")
    first_versions = aggregate_by(
        union_snapshot_and_inserts(snapshot, inserts),
        ["doc_id"],
        copied=F.count_if(F.isnull("event_seq")),
        first_event_seq=F.min("event_seq"),
        doc_json=F.min_by("doc_json", snapshot_first_order()),
    )
    insert_counts = aggregate_by(
        inserts, ["doc_id"], inserts=F.count_distinct("event_seq")
    )
    return first_versions.join(insert_counts, "doc_id", "left").selectExpr(
        "doc_id",
        "CASE WHEN inserts IS NULL THEN 'snapshot' WHEN copied = 0 THEN 'tail' ELSE 'both' END"
        " AS origin",
        "copied + coalesce(inserts, 0) AS deliveries",
        "first_event_seq",
        "doc_json",
    )


def attach_documents(events: DataFrame, documents: DataFrame) -> DataFrame:
    """Enrich each update event with the collection's current document as ``full_document``.

    ``lookup`` is 'found' or 'missing' for updates and 'none' for other events, which skip the join.
    """
    is_update = F.col("operation_type") == "update"
    current_docs = documents.selectExpr(
        "doc_id", "doc_json AS full_document", "'found' AS lookup"
    )
    updates = lookup(
        events.filter(is_update).drop("full_document"),
        current_docs,
        spread_by="event_seq",
    )
    non_updates = events.filter(~is_update).withColumn("lookup", F.lit("none"))
    return union_by_name([non_updates, updates.fillna("missing", "lookup")])
