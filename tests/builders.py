"""Builders for synthetic feed and change log rows used in tests."""

import json
from datetime import UTC, datetime, timedelta

from shelfworks.model import BOOK_COLLECTION
from shelfworks.operators.messages import topic_name

START_TIME = datetime(2024, 3, 1, tzinfo=UTC)
WATCHED_NAMESPACE = {"db": BOOK_COLLECTION.database, "coll": BOOK_COLLECTION.collection}


def envelope(payload: object) -> str:
    """Wrap ``payload`` in a JSON message envelope."""
    return json.dumps(
        {"schema": {"type": "string", "optional": False}, "payload": payload}
    )


def make_event_json(
    document: str | dict | None, doc_id: str | None = "d1", **overrides: object
) -> str:
    """Build a book insert event as JSON, with overrides. String documents are embedded verbatim."""
    event = {
        "operationType": "insert",
        "ns": WATCHED_NAMESPACE,
        "documentKey": {"_id": {"$oid": doc_id}},
    }
    metadata_json = json.dumps({**event, **overrides})
    document_json = document if isinstance(document, str) else json.dumps(document)
    return f'{metadata_json[:-1]}, "fullDocument": {document_json}}}'


def make_message(offset: int, value: str | None, minutes: float = 0) -> dict:
    """Build a feed row timestamped ``minutes`` after ``START_TIME``."""
    timestamp = START_TIME + timedelta(minutes=minutes)
    return {
        "feed_offset": offset,
        "msg_ts": timestamp,
        "topic": topic_name(),
        "msg_value": value,
    }


def make_insert_message(
    offset: int, doc_id: str | None = None, **fields: object
) -> dict:
    """Build a feed row that inserts a document with the given fields."""
    return make_message(
        offset, envelope(make_event_json(fields, doc_id or f"d{offset}"))
    )


def make_change_log_row(
    seq: int,
    operation: str,
    doc_id: str | None,
    document: str | dict | None = None,
    minutes: float = 0,
    removed: list | None = None,
    ns: dict | None = WATCHED_NAMESPACE,
) -> dict:
    """Build a change log row. For updates, ``document`` holds the updated fields."""
    document_json = json.dumps(document) if isinstance(document, dict) else document
    is_update = operation == "update"
    description = {"updated_fields": document_json, "removed_fields": removed}
    return {
        "event_seq": seq,
        "cluster_time": START_TIME + timedelta(minutes=minutes),
        "operation_type": operation,
        "ns": ns,
        "doc_id": doc_id,
        "full_document": None if is_update else document_json,
        "update_description": description if is_update else None,
    }
