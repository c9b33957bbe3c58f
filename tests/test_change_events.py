"""Tests for decoding, publishing and applying change events."""

import json
from datetime import UTC, datetime

import pytest

from shelfworks.model import CHANGE_LOG, DOCUMENTS, FEED, TOPIC_PREFIX
from shelfworks.operators.sql import DECODED_MESSAGES
from shelfworks.plans.changes import events, queries
from shelfworks.plans.changes.replica import Replica
from shelfworks.plans.changes.sql import CHANGE_LOG_APPLY
from shelfworks.sources.parquet import read_table, read_tables
from tests.builders import make_change_log_row
from tests.support import (
    assert_same_table,
    make_dataframe,
    parse_json_object,
    collect_sorted_rows,
    run_sql,
    sample_folder,
)


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_folder):
    return awkward_folder if request.param == "awkward" else sample_folder("sf0.01")


def test_every_message_is_decoded_or_has_error_status(spark, folder):
    actual = (
        queries.envelope_decode(spark, folder)
        .toArrow()
        .sort_by("feed_offset")
        .to_pylist()
    )
    expected = run_sql(folder, DECODED_MESSAGES).sort_by("feed_offset").to_pylist()
    for row, expected_row in zip(actual, expected, strict=True):
        for name in ("feed_offset", "status", "operation_type", "doc_id"):
            assert row[name] == expected_row[name]
        assert {"db": row["ns_db"], "coll": row["ns_coll"]} == expected_row["ns"]
        assert parse_json_object(row["full_document"]) == parse_json_object(
            expected_row["full_document"]
        )
        has_document = bool(row["full_document"]) if row["status"] == "ok" else None
        assert row["has_document"] == has_document
        epoch_seconds = expected_row["event_second"]
        in_range = epoch_seconds is not None and epoch_seconds < 10**12
        assert row["event_time"] == (
            datetime.fromtimestamp(epoch_seconds, UTC) if in_range else None
        )


def test_malformed_messages_are_quarantined_unchanged(spark, store, awkward_folder):
    messages = read_table(spark, awkward_folder, FEED)
    events.store_events(messages, store, store, "all")
    undecoded = messages.join(store.read(events.EVENTS), "feed_offset", "left_anti")
    assert collect_sorted_rows(
        store.read(events.MALFORMED_MESSAGES).drop("reason")
    ) == collect_sorted_rows(undecoded)


def test_published_messages_round_trip_to_source_events(spark, folder):
    change_log = read_table(spark, folder, CHANGE_LOG).filter("ns.db IS NOT NULL")
    events_by_seq = {event.event_seq: event for event in change_log.collect()}
    published = queries.topic_publish(spark, folder).collect()
    assert sorted(message.event_seq for message in published) == sorted(events_by_seq)

    for message in published:
        source = events_by_seq[message.event_seq]
        key = json.loads(message.msg_key)
        value = json.loads(message.msg_value)
        assert key["schema"] == value["schema"] == {"type": "string", "optional": False}
        event = json.loads(value["payload"])
        assert (
            json.loads(key["payload"])["_id"]
            == event["_id"]
            == {"_data": str(source.event_seq)}
        )
        assert event["ns"] == {
            part: name for part, name in source.ns.asDict().items() if name
        }
        assert message.topic == ".".join([TOPIC_PREFIX, *event["ns"].values()])
        assert message.operation_type == event["operationType"] == source.operation_type
        assert message.doc_id == source.doc_id
        assert event.get("documentKey") == (
            source.doc_id and {"_id": {"$oid": source.doc_id}}
        )
        assert event.get("fullDocument") == parse_json_object(source.full_document)


def test_replica_applies_inserts_updates_replaces_and_deletes(spark, store):
    snapshot_ids = ("quiet", "edited", "gone", "back")
    snapshot = [(doc_id, '{"sku": "old", "gia_moi": 1}') for doc_id in snapshot_ids]
    change_log = [
        make_change_log_row(
            1, "update", "edited", {"Gia_Moi": 2, "sku": "new"}, removed=["SKU"]
        ),
        make_change_log_row(2, "update", "edited", {"other": 1}),
        make_change_log_row(3, "delete", "gone"),
        make_change_log_row(4, "update", "gone", {"sku": "ghost"}),
        make_change_log_row(5, "update", "unknown", {"sku": "ghost"}),
        make_change_log_row(6, "delete", "back"),
        make_change_log_row(7, "update", "back", {"gia_moi": 7}),
        make_change_log_row(8, "insert", "back", {"sku": "again"}),
        make_change_log_row(9, "replace", "blank", None),
    ]
    replica = Replica(store, ["sku", "gia_moi"])
    replica.apply(
        make_dataframe(spark, CHANGE_LOG.schema, change_log),
        make_dataframe(spark, DOCUMENTS.schema, snapshot),
    )
    assert collect_sorted_rows(replica.documents()) == [
        ("back", "again", None, 8),
        ("blank", None, None, 9),
        ("edited", None, 2.0, 2),
        ("quiet", "old", 1.0, None),
    ]


def test_incremental_apply_with_replays_matches_full_apply(
    spark, store, awkward_folder
):
    change_log, snapshot = read_tables(spark, awkward_folder, CHANGE_LOG, DOCUMENTS)
    expected = run_sql(awkward_folder, CHANGE_LOG_APPLY)
    replica = Replica(store, expected.column_names[1:-1])
    first_batch = change_log.filter("event_seq < 900")
    second_batch = change_log.filter("event_seq >= 900")
    for batch in (first_batch, second_batch, second_batch, first_batch):
        replica.apply(batch, snapshot)
    assert_same_table(replica.documents(), expected)
