"""Filter change events and convert them to and from JSON messages, in batch or streaming.

A message is double-encoded JSON: an envelope ``{"schema": ..., "payload": "..."}`` whose payload is
the event serialized as a string.
"""

from collections.abc import Iterable
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfworks.functions.binding import let
from shelfworks.functions.json_text import (
    as_number,
    as_string,
    declared_members,
    is_object,
    get_raw_object,
)
from shelfworks.functions.numbers import integer_or_null
from shelfworks.model import BOOK_COLLECTION, FIELDS, TOPIC_PREFIX, Namespace
from shelfworks.operators.conform import conform
from shelfworks.operators.frames import evaluate_once, union_by_name

# Operations that modify an existing document.
NON_INSERT_OPERATIONS = ("update", "replace", "delete")

# Valid timestamp range in epoch seconds (years 1 to 9999).
_TIMESTAMP_RANGE = (-62_135_596_800, 253_402_300_799)

_EVENT_HEADER_FIELDS = (
    "operationType variant",
    "ns struct<db: variant, coll: variant>",
    "documentKey struct<_id: struct<`$oid`: variant>>",
    "clusterTime struct<`$timestamp`: struct<t: variant>>",
)


def in_namespace(namespace: Namespace = BOOK_COLLECTION) -> Column:
    """Return whether an event's database and collection exactly match the namespace."""
    return (F.col("ns.db") == namespace.database) & (
        F.col("ns.coll") == namespace.collection
    )


def filter_inserts(
    events: DataFrame, namespace: Namespace = BOOK_COLLECTION
) -> DataFrame:
    """Return the insert events for the given collection."""
    return events.filter("operation_type = 'insert'").filter(in_namespace(namespace))


def document_events(
    change_log: DataFrame, namespace: Namespace = BOOK_COLLECTION
) -> DataFrame:
    """Return the document-level events for the given collection."""
    return change_log.filter("doc_id IS NOT NULL").filter(in_namespace(namespace))


def deduplicate_events(change_log: DataFrame) -> DataFrame:
    """Drop duplicate events caused by replaying part of a change log."""
    return change_log.dropDuplicates(["event_seq"])


def union_snapshot_and_inserts(snapshot: DataFrame, inserts: DataFrame) -> DataFrame:
    """Union the snapshot and insert events as ``doc_id``, ``doc_json`` and ``event_seq``."""
    inserted_docs = inserts.selectExpr(
        "doc_id", "full_document AS doc_json", "event_seq"
    )
    return union_by_name([snapshot, inserted_docs])


def snapshot_first_order() -> Column:
    """Return a sort key for ``min_by`` and ``max_by`` that puts snapshot rows first.

    Their ``event_seq`` is null. A bare null would be skipped; inside a struct it sorts first.
    """
    return F.struct("event_seq")


def decode(messages: DataFrame, document_filter: Column | None = None) -> DataFrame:
    """Parse each message's ``msg_value`` into event columns and a ``status``.

    ``status`` is 'empty', 'bad_envelope', 'bad_event' or 'ok'. The event's ``operation_type``,
    ``ns``, ``doc_id``, ``event_second``, ``event_time`` and ``full_document`` are null if the
    status isn't 'ok', or if the field is missing or has the wrong JSON type.

    ``document_filter`` is a predicate on the other columns that limits which documents are extracted.
    """
    status = """CASE
        WHEN msg_value IS NULL THEN 'empty'
        WHEN _payload IS NULL THEN 'bad_envelope'
        WHEN _head IS NULL THEN 'bad_event'
        ELSE 'ok'
    END"""
    header = F.col("_head")
    seconds = F.col("_head.event_second")
    columns = {
        "status": F.expr(status),
        "operation_type": header["operation_type"],
        "ns": F.struct("_head.db", "_head.coll"),
        "doc_id": header["doc_id"],
        "event_second": seconds,
        "event_time": F.timestamp_seconds(
            F.when(seconds.between(*_TIMESTAMP_RANGE), seconds)
        ),
    }
    should_extract = header.isNotNull() if document_filter is None else document_filter
    payload, event_header, document = _build_decode_expressions()
    parsed = evaluate_once(
        evaluate_once(messages, "_payload", payload), "_head", event_header
    )
    decoded = evaluate_once(
        parsed.withColumns(columns), "full_document", F.when(should_extract, document)
    )
    return decoded.drop("_payload", "_head")


def is_insert_into(namespace: Namespace) -> Column:
    """Return whether an event is an insert into the collection, with or without a document."""
    return (F.col("operation_type") == "insert") & in_namespace(namespace)


def is_book_insert(namespace: Namespace = BOOK_COLLECTION) -> Column:
    """Return whether a decoded message inserts a document into the collection; never null."""
    return (is_insert_into(namespace) & F.isnotnull("full_document")).eqNullSafe(True)


def book_inserts(
    messages: DataFrame,
    fields: Iterable[str] = FIELDS,
    namespace: Namespace = BOOK_COLLECTION,
) -> DataFrame:
    """Return ``feed_offset``, ``msg_ts``, ``doc_id`` and typed fields per inserted document."""
    inserts = decode(messages, is_insert_into(namespace)).filter(
        "full_document IS NOT NULL"
    )
    documents = inserts.select("feed_offset", "msg_ts", "doc_id", "full_document")
    return conform(documents, "full_document", fields)


def topic_name(
    namespace: Namespace = BOOK_COLLECTION, prefix: str = TOPIC_PREFIX
) -> str:
    """Return the topic name for a collection's events."""
    return f"{prefix}.{namespace.database}.{namespace.collection}"


def encode(
    events: DataFrame, resume_token: Column, prefix: str = TOPIC_PREFIX
) -> DataFrame:
    """Add the ``topic``, ``msg_key``, ``msg_value`` and ``msg_ts`` needed to publish each event.

    ``resume_token`` is a struct that identifies the event; it becomes ``_id`` in both key and
    value. The document is embedded verbatim, or as null if it isn't a JSON object.
    """
    event_id = resume_token.alias("_id")
    cluster_time = _build_nested_struct(
        F.unix_seconds("cluster_time"), "$timestamp", "t"
    )
    header = F.to_json(
        F.struct(
            event_id,
            F.col("operation_type").alias("operationType"),
            cluster_time.alias("clusterTime"),
            "ns",
            _build_nested_struct(F.col("doc_id"), "_id", "$oid").alias("documentKey"),
        )
    )
    document = F.col("full_document")
    doc_json = F.when(is_object(document), document).otherwise("null")
    event = F.concat(
        F.regexp_replace(header, r"\}\z", ',"fullDocument":'), doc_json, F.lit("}")
    )
    return events.withColumns(
        {
            "topic": F.concat_ws(".", F.lit(prefix), "ns.db", "ns.coll"),
            "msg_key": _build_envelope(F.to_json(F.struct(event_id))),
            "msg_value": _build_envelope(event),
            "msg_ts": F.current_timestamp(),
        }
    )


def encode_log(change_log: DataFrame, prefix: str = TOPIC_PREFIX) -> DataFrame:
    """Encode change log events, using ``event_seq`` as both the resume token and the offset."""
    event_seq = F.col("event_seq")
    resume_token = _build_nested_struct(event_seq.cast("string"), "_data")
    return encode(change_log, resume_token, prefix).withColumn("feed_offset", event_seq)


@cache
def _build_decode_expressions() -> tuple[Column, Column, Column]:
    """Build expressions for the payload, and for the event header and document in ``_payload``.

    Cached because they are slow to build and identical for every micro-batch.
    """

    def parse_header(event: Column) -> Column:
        seconds = as_number(event["clusterTime"]["$timestamp"]["t"])
        header = F.struct(
            event["operationType"].cast("string").alias("operation_type"),
            *(as_string(event["ns"][field]).alias(field) for field in ("db", "coll")),
            as_string(event["documentKey"]["_id"]["$oid"]).alias("doc_id"),
            integer_or_null(seconds, "bigint").alias("event_second"),
        )
        return F.when(as_string(event["operationType"]).isNotNull(), header)

    envelope = declared_members(F.col("msg_value"), "payload variant")
    payload = F.col("_payload")
    return (
        let(envelope, lambda fields: as_string(fields["payload"])),
        let(declared_members(payload, *_EVENT_HEADER_FIELDS), parse_header),
        get_raw_object(payload, "fullDocument"),
    )


def _build_nested_struct(value: Column, *path: str) -> Column:
    """Wrap the value in nested structs along the field path; null if the value is null."""
    nested = value
    for name in reversed(path):
        nested = F.struct(nested.alias(name))
    return F.when(value.isNotNull(), nested)


def _build_envelope(payload: Column) -> Column:
    schema = F.expr("named_struct('type', 'string', 'optional', false)")
    return F.to_json(F.struct(schema.alias("schema"), payload.alias("payload")))
