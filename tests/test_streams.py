"""Test streaming jobs across stops, crashes and restarts as new input arrives.

Each job's final output must match its reference SQL run over the full input.
"""

import json
import time
from functools import partial
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from shelfworks.model import BOOKS, CHANGE_LOG, DOCUMENTS, FEED, STAGING, Namespace
from shelfworks.operators.messages import filter_inserts, topic_name
from shelfworks.plans.changes.events import MALFORMED_MESSAGES
from shelfworks.plans.staging.compaction import compact_staging
from shelfworks.sources.parquet import ParquetStore
from shelfworks.sources.topics import TopicFolder
from shelfworks.streaming import (
    archive,
    capture,
    crawl_runs,
    first_seen,
    followups,
    health,
    loads,
    prices,
    queries,
    sql,
)
from shelfworks.streaming.ranges import RangeCommitLog
from shelfworks.streaming.runner import StreamRunner
from tests.builders import (
    envelope,
    make_event_json,
    make_insert_message,
    make_change_log_row,
    make_message,
)
from tests.support import (
    assert_same_table,
    make_dataframe,
    parse_json_object,
    collect_sorted_rows,
    run_sql,
)

IN_ORDER_FEED_FILTERS = (
    "feed_offset < 700",
    "feed_offset BETWEEN 700 AND 1400",
    "feed_offset > 1400",
)
# Events arrive out of order, and the overlapping ranges deliver some of them twice.
OUT_OF_ORDER_LOG_FILTERS = (
    "event_seq > 1200",
    "event_seq < 600",
    "event_seq BETWEEN 400 AND 1500",
)


class CrashingStreamRunner(StreamRunner):
    """Stream runner that fails after writing a batch but before committing its offset."""

    def _launch(self, stream, write, mode):
        def write_and_crash(batch_df, batch_id):
            write(batch_df, batch_id)
            raise OSError("power cut")

        return super()._launch(stream, write_and_crash, mode)


@pytest.fixture
def source(spark, awkward_folder):
    return ParquetStore(spark, awkward_folder)


@pytest.fixture
def inbox(spark):
    return ParquetStore.scratch(spark)


@pytest.fixture
def deliver(source, inbox, tmp_path):
    """Return a helper that appends a table's rows incrementally and runs a job after each append.

    The second run crashes and is replayed from the checkpoint.
    """

    def run_job(table, conditions, job):
        checkpoint = str(tmp_path / "checkpoint")
        for index, condition in enumerate(conditions):
            inbox.append(table, source.read(table).filter(condition))
            if index == 1:
                with pytest.raises(StreamingQueryException, match="power cut"):
                    job(inbox.stream(table), run=CrashingStreamRunner(checkpoint))
            job(inbox.stream(table), run=StreamRunner(checkpoint))

    return run_job


@pytest.fixture
def expected(awkward_folder):
    return partial(run_sql, awkward_folder)


def test_stage_feed_stages_valid_rows_and_quarantines_invalid_rows(
    deliver, store, expected
):
    deliver(
        FEED,
        IN_ORDER_FEED_FILTERS[::-1],
        partial(loads.stage_feed, staging=store, quarantine=store),
    )
    staged_df = store.read(STAGING).withColumnRenamed("row_seq", "feed_offset")
    assert_same_table(staged_df, expected(sql.FEED_TO_STAGING))

    hourly_metrics = expected(sql.STREAM_FEED_HEALTH).to_pydict()
    assert store.read(MALFORMED_MESSAGES).count() == sum(hourly_metrics["malformed"])
    too_long_df = store.read(STAGING.rejects()).filter("reason LIKE 'too_long: %'")
    assert (
        too_long_df.count()
        == sum(hourly_metrics["book_inserts"]) - staged_df.count()
        > 0
    )


def test_backlog_commits_ranges_in_order_and_resumes_at_failed_range(
    spark, source, inbox
):
    for remainder in (2, 0, 1):
        inbox.append(
            FEED, source.read(FEED).filter(f"pmod(feed_offset, 3) = {remainder}")
        )
    written_offsets = []
    batch_ids = []
    runner = StreamRunner.scratch(spark, batch_size=50)

    def write_batch(batch_df, batch_id):
        written_offsets.append(collect_sorted_rows(batch_df.select("feed_offset")))
        batch_ids.append(batch_id)
        if len(written_offsets) == 3:
            raise OSError("power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        runner.start_by_ranges(inbox.stream(FEED), write_batch)
    StreamRunner(runner.checkpoint, batch_size=100).start_by_ranges(
        inbox.stream(FEED), write_batch
    )

    offsets = collect_sorted_rows(source.read(FEED, "feed_offset"))
    expected_ranges = [
        (0, 50),
        (50, 100),
        (100, 150),
        (100, 150),
        (150, 250),
        (250, 300),
    ]
    assert written_offsets == [offsets[start:stop] for start, stop in expected_ranges]
    assert batch_ids[2] == batch_ids[3]
    assert len(set(batch_ids)) == 5


def test_duplicate_events_stay_in_same_range(spark, source, inbox):
    event_df = source.read(CHANGE_LOG).limit(1).drop("event_seq")
    event_seq_expr = "explode(array(5L, 5L, 5L, 6L, 7L, 8L, 8L)) AS event_seq"
    inbox.append(CHANGE_LOG, event_df.selectExpr("*", event_seq_expr))
    seqs_by_batch = {}
    runner = StreamRunner.scratch(spark, batch_size=2)

    def write_batch(batch_df, batch_id):
        seqs_by_batch[batch_id] = [
            seq for (seq,) in collect_sorted_rows(batch_df.select("event_seq"))
        ]

    runner.start_on_log(inbox.stream(CHANGE_LOG), write_batch)
    assert list(seqs_by_batch.values()) == [[5, 5, 5], [6], [7, 8, 8]]


def test_capture_preserves_ranges_published_before_failure(spark, source, tmp_path):
    insert_seqs = collect_sorted_rows(
        filter_inserts(source.read(CHANGE_LOG)).select("event_seq").distinct()
    )
    topics = TopicFolder(spark, str(tmp_path))
    runner = StreamRunner.scratch(spark, len(insert_seqs) // 2)
    original_publish, batch_ids = topics.publish, []

    def fail_on_second_range(messages_df, batch_id):
        batch_ids.append(batch_id)
        if len(batch_ids) == 3:
            raise OSError("power cut")
        original_publish(messages_df, batch_id)

    def read_tail_offsets():
        return collect_sorted_rows(topics.read(topic_name()).select("feed_offset"))[
            snapshot_count:
        ]

    snapshot_count = source.read(DOCUMENTS).count()
    with patch.object(topics, "publish", fail_on_second_range):
        with pytest.raises(StreamingQueryException, match="power cut"):
            capture.capture_changes(source, topics, runner)
        assert 0 < len(read_tail_offsets()) <= runner.batch_size
        capture.capture_changes(source, topics, runner)
    assert batch_ids[3] == batch_ids[2]
    assert read_tail_offsets() == insert_seqs


@pytest.mark.parametrize("job", ["prices", "inserts"])
def test_out_of_order_message_fails_order_dependent_job(
    spark, source, inbox, store, job
):
    runner = StreamRunner.scratch(spark)
    run_job = {
        "prices": partial(
            prices.track_prices, warehouse=source, target=store, run=runner
        ),
        "inserts": partial(first_seen.deduplicate_inserts, target=store, run=runner),
    }[job]
    inbox.append(
        FEED,
        make_dataframe(
            spark, FEED.schema, [make_insert_message(9, "d", sku="a", gia_moi=2)]
        ),
    )
    run_job(inbox.stream(FEED))
    inbox.append(
        FEED,
        make_dataframe(
            spark, FEED.schema, [make_insert_message(1, "d", sku="a", gia_moi=1)]
        ),
    )
    with pytest.raises(StreamingQueryException, match="feed_offset 1 arrived"):
        run_job(inbox.stream(FEED))


def test_compaction_between_crash_and_replay_creates_no_duplicates(spark, inbox, store):
    inbox.append(
        FEED,
        make_dataframe(
            spark, FEED.schema, [make_insert_message(n, sku=n) for n in range(3)]
        ),
    )
    run_job = partial(loads.stage_feed, inbox.stream(FEED), store, store)
    runner = StreamRunner.scratch(spark)
    with pytest.raises(StreamingQueryException, match="power cut"):
        run_job(CrashingStreamRunner(runner.checkpoint))
    compact_staging(store)
    compact_staging(store)
    run_job(runner)
    assert collect_sorted_rows(store.read(STAGING, "row_seq")) == [(0,), (1,), (2,)]


def test_stages_deeply_nested_documents_and_quarantines_only_unparseable_ones(
    spark, inbox, store
):
    def make_nested_event(depth):
        return make_event_json(
            f'{{"x": {"[" * depth}{"]" * depth}, "sku": {depth}.50}}'
        )

    duplicate_key_event = make_event_json({"sku": "twice"}).replace(
        '"d1"}', '"d1"}, "k": 1, "k": 2'
    )
    events = [
        make_nested_event(129),
        make_nested_event(500),
        duplicate_key_event,
        make_nested_event(5_000),
    ]
    messages = [
        make_message(offset, envelope(event)) for offset, event in enumerate(events)
    ]
    inbox.append(FEED, make_dataframe(spark, FEED.schema, messages))
    loads.stage_feed(inbox.stream(FEED), store, store, StreamRunner.scratch(spark))
    staged_rows = collect_sorted_rows(store.read(STAGING, "row_seq", "sku"))
    assert staged_rows == [(0, "129.50"), (1, "500.50"), (2, "twice")]
    assert collect_sorted_rows(
        store.read(MALFORMED_MESSAGES, "feed_offset", "reason")
    ) == [(3, "bad_event")]


def test_backlog_is_staged_in_offset_ranges(spark, source, store, expected):
    runner = StreamRunner.scratch(spark)
    loads.stage_feed_in_batches(
        source.stream(FEED), store, store, runner, batch_size=160
    )
    committed_ranges = RangeCommitLog(
        spark, runner.checkpoint, "feed_offset"
    ).committed()
    assert [message_count for *_, message_count in committed_ranges] == [160, 140]
    staged_df = store.read(STAGING).withColumnRenamed("row_seq", "feed_offset")
    assert_same_table(staged_df, expected(sql.FEED_TO_STAGING))


def test_archive_feed_writes_each_message_once_batched_by_offset(
    deliver, source, inbox, store, tmp_path
):
    job = partial(archive.archive_feed, archive=store, batch_size=40)
    deliver(FEED, IN_ORDER_FEED_FILTERS, job)
    job(inbox.stream(FEED), run=StreamRunner(str(tmp_path / "checkpoint")))

    archived_rows = collect_sorted_rows(store.read(archive.ARCHIVE))
    assert [row[:-1] for row in archived_rows] == collect_sorted_rows(source.read(FEED))
    batch_numbers = [row[-1] for row in archived_rows]
    assert batch_numbers == sorted(batch_numbers)
    assert batch_numbers == [row[0] // 40 for row in archived_rows]


def test_deduplicate_inserts_matches_sql(deliver, store, expected):
    deliver(
        FEED,
        IN_ORDER_FEED_FILTERS,
        partial(first_seen.deduplicate_inserts, target=store),
    )
    assert_same_table(
        store.read(first_seen.UNIQUE_INSERTS), expected(sql.STREAM_INSERT_DEDUP)
    )


def test_announce_new_books_matches_sql(deliver, source, store, expected):
    job = partial(first_seen.announce_new_books, warehouse=source, target=store)
    deliver(FEED, IN_ORDER_FEED_FILTERS, job)
    assert_same_table(store.read(first_seen.NEW_BOOKS), expected(sql.STREAM_NEW_BOOKS))


def test_track_prices_matches_sql(as_at_scale, deliver, source, store, expected):
    deliver(
        FEED,
        IN_ORDER_FEED_FILTERS,
        partial(prices.track_prices, warehouse=source, target=store),
    )
    assert_same_table(
        prices.read_price_changes(store), expected(sql.STREAM_PRICE_CHANGES)
    )


def test_track_prices_in_small_batches_matches_sql_without_reading_history(
    spark, source, store, expected, monkeypatch
):
    monkeypatch.setattr(prices, "BATCHES_BETWEEN_COMPACTIONS", 2)
    with patch.object(store, "read", wraps=store.read) as read_spy:
        prices.track_prices(
            source.stream(FEED),
            source,
            store,
            StreamRunner.scratch(spark, batch_size=110),
        )
    assert {call.args[0] for call in read_spy.call_args_list} == {prices.LAST_PRICES}
    assert len(store.batches(prices.LAST_PRICES)) == 1
    assert_same_table(
        prices.read_price_changes(store), expected(sql.STREAM_PRICE_CHANGES)
    )


def test_monitor_feed_matches_sql(deliver, store, expected):
    deliver(FEED, IN_ORDER_FEED_FILTERS, partial(health.monitor_feed, target=store))
    assert_same_table(
        health.read_latest_health_metrics(store), expected(sql.STREAM_FEED_HEALTH)
    )


def test_late_inserts_merge_crawl_runs(deliver, store, expected):
    early_filter = "cluster_time < '2024-03-02 06:00'"
    late_filter = "cluster_time > '2024-03-03 18:00'"
    conditions = (
        f"{early_filter} OR event_seq < 900",
        late_filter,
        f"NOT {early_filter}",
    )
    deliver(CHANGE_LOG, conditions, partial(crawl_runs.track_crawl_runs, target=store))
    assert_same_table(
        crawl_runs.read_current_runs(store), expected(sql.STREAM_CRAWL_SESSIONS)
    )


def test_followups_are_joined_regardless_of_arrival_order(deliver, store, expected):
    deliver(
        CHANGE_LOG,
        OUT_OF_ORDER_LOG_FILTERS,
        partial(followups.track_followups, target=store),
    )
    assert_same_table(
        store.read(followups.FOLLOWUPS), expected(sql.STREAM_INSERT_FOLLOWUPS)
    )


def test_change_log_batching_does_not_affect_crawl_runs_or_followups(
    spark, source, store, expected
):
    batch_size = (
        source.read(CHANGE_LOG).filter("operation_type = 'insert'").count() // 2 + 1
    )
    crawl_runs.track_crawl_runs(
        source.stream(CHANGE_LOG), store, StreamRunner.scratch(spark, batch_size)
    )
    assert_same_table(
        crawl_runs.read_current_runs(store), expected(sql.STREAM_CRAWL_SESSIONS)
    )
    followups.track_followups(
        source.stream(CHANGE_LOG), store, StreamRunner.scratch(spark, 2 * batch_size)
    )
    assert_same_table(
        store.read(followups.FOLLOWUPS), expected(sql.STREAM_INSERT_FOLLOWUPS)
    )


def test_enrich_updates_matches_sql(deliver, source, inbox, store, expected):
    inbox.append(DOCUMENTS, source.read(DOCUMENTS))
    deliver(
        CHANGE_LOG,
        OUT_OF_ORDER_LOG_FILTERS,
        lambda _, run: capture.enrich_updates(inbox, store, run),
    )
    assert_same_table(
        store.read(capture.ENRICHED_EVENTS), expected(sql.FULL_DOCUMENT_LOOKUP)
    )


def test_capture_publishes_snapshot_then_inserts(spark, source, awkward_folder):
    snapshot_docs = {
        ("snapshot", None, row.doc_id): row.doc_json
        for row in source.read(DOCUMENTS).collect()
    }
    inserts = filter_inserts(source.read(CHANGE_LOG)).collect()
    expected_docs = snapshot_docs | {
        ("tail", row.event_seq, row.doc_id): row.full_document for row in inserts
    }

    messages = queries.change_capture(spark, awkward_folder).collect()
    assert len(messages) == len(expected_docs)
    for message in messages:
        event = json.loads(json.loads(message.msg_value)["payload"])
        assert event.get("fullDocument") == parse_json_object(
            expected_docs.pop(message[:3])
        )
        assert (event["operationType"], message.topic) == ("insert", topic_name())


def test_capture_supports_custom_namespace_and_topic_prefix(spark, store, tmp_path):
    store.create(DOCUMENTS)
    maps_namespace = {"db": "Shop", "coll": "Maps"}
    log_rows = [
        make_change_log_row(1, "insert", "a", {}),
        make_change_log_row(2, "insert", "b", {}, ns=maps_namespace),
    ]
    store.append(CHANGE_LOG, make_dataframe(spark, CHANGE_LOG.schema, log_rows))
    topics = TopicFolder(spark, str(tmp_path / "topics"))
    capture.capture_changes(
        store, topics, StreamRunner.scratch(spark), Namespace("Shop", "Maps"), "cdc"
    )
    assert collect_sorted_rows(topics.read().select("feed_offset", "topic")) == [
        (2, "cdc.Shop.Maps")
    ]


def test_follow_mode_processes_messages_published_after_start(spark, store, tmp_path):
    topics = TopicFolder(spark, str(tmp_path / "topics"))
    runner = StreamRunner(str(tmp_path / "checkpoint"), follow=True)
    query = loads.stage_feed(topics.stream(topic_name()), store, store, runner)
    try:
        topics.publish(
            make_dataframe(spark, FEED.schema, [make_insert_message(1, sku="late")]),
            "one",
        )
        deadline = time.monotonic() + 60
        while store.read(STAGING).isEmpty() and time.monotonic() < deadline:
            assert not query.awaitTermination(1)
    finally:
        query.stop()
    assert collect_sorted_rows(store.read(STAGING, "row_seq", "sku")) == [(1, "late")]
