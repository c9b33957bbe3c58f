"""Tests for Parquet tables, topic folders, Kafka records and the scratch folder."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shelfworks.model import AUTHORS, BOOKS, FEED
from shelfworks.sources import kafka
from shelfworks.sources.parquet import ParquetStore
from shelfworks.sources.scratch import materialize, scratch_scope, get_checkpoint_folder
from shelfworks.sources.topics import TopicFolder
from tests.builders import make_message
from tests.support import make_dataframe, collect_sorted_rows


def authors(spark, *ids):
    return make_dataframe(
        spark, AUTHORS.schema, [(author_id, f"Tên {author_id}") for author_id in ids]
    )


def read_author_ids(store):
    return [author_id for author_id, _ in collect_sorted_rows(store.read(AUTHORS))]


def test_create_writes_empty_table_with_schema(spark, store):
    store.create(BOOKS)
    raw_df = spark.read.parquet(*store.locations(BOOKS)).drop("batch")
    assert dict(raw_df.dtypes) == BOOKS.columns
    assert raw_df.isEmpty()


@pytest.mark.parametrize("open_table", [ParquetStore.read, ParquetStore.stream])
def test_missing_table_raises_file_not_found(store, open_table):
    with pytest.raises(FileNotFoundError, match="sach"):
        open_table(store, BOOKS)


def test_append_resolves_columns_by_name_and_casts_to_schema(spark, store):
    df = make_dataframe(
        spark, "extra int, author_name string, author_id int", [(0, "Lê An", 1)]
    )
    assert store.append(AUTHORS, df) == 1
    store.create(AUTHORS)
    assert collect_sorted_rows(store.read(AUTHORS)) == [(1, "Lê An")]


def test_appending_empty_or_duplicate_batch_is_noop(spark, store, tmp_path):
    store.append(AUTHORS, authors(spark, 1), "monday")
    files_before = set(tmp_path.rglob("*"))
    assert store.append(AUTHORS, authors(spark)) == 0
    assert store.append(AUTHORS, authors(spark, 1), "monday") == 0
    assert set(tmp_path.rglob("*")) == files_before


def test_read_returns_snapshot_isolated_from_later_writes(spark, store):
    store.append(AUTHORS, authors(spark, 1))
    snapshot = store.read(AUTHORS)
    store.append(AUTHORS, authors(spark, 2))
    store.replace(AUTHORS, store.read(AUTHORS).filter("author_id > 1"))
    store.append(AUTHORS, authors(spark, 3))
    assert snapshot.count() == 1
    assert read_author_ids(store) == [2, 3]


@pytest.mark.parametrize("write", ["append", "replace"])
def test_failed_write_leaves_table_unchanged(spark, store, write):
    store.append(AUTHORS, authors(spark, 1))
    failing_expr = "IF(id = 9, raise_error('lost'), 'x') AS author_name"
    with pytest.raises(PySparkException, match="lost"):
        getattr(store, write)(
            AUTHORS, spark.range(10).selectExpr("id AS author_id", failing_expr)
        )
    assert read_author_ids(store) == [1]


def test_writes_to_shallow_copy_do_not_affect_base_store(spark, store):
    store.append(AUTHORS, authors(spark, 1))
    copy = ParquetStore.scratch(spark, base=store)
    copy.append(AUTHORS, authors(spark, 2))
    assert read_author_ids(copy) == [1, 2]
    copy.replace(AUTHORS, authors(spark, 3))
    assert (read_author_ids(store), read_author_ids(copy)) == ([1], [3])


def test_publish_writes_each_batch_once_per_topic_folder(spark, tmp_path):
    topics = TopicFolder(spark, str(tmp_path))
    assert topics.read().isEmpty()
    topic_names = ["p.shop.Books", "p.shop.books", "p.a/b=c"]
    messages = make_dataframe(
        spark,
        FEED.schema,
        [{**make_message(1, "x"), "topic": name} for name in topic_names],
    )
    topics.publish(messages.filter(F.col("topic") == topic_names[0]), "one")
    topics.publish(messages, "one")
    assert len(list(tmp_path.iterdir())) == 3
    assert collect_sorted_rows(topics.read()) == collect_sorted_rows(messages)
    assert topics.read(topic_names[2]).count() == 1


def test_kafka_records_preserve_or_derive_feed_offset(spark):
    messages = make_dataframe(
        spark,
        FEED.schema,
        [{**make_message(-5, "giá"), "msg_key": "k"}, make_message(7, None)],
    )
    kafka_source_columns = {
        "key": F.col("key").cast("binary"),
        "value": F.col("value").cast("binary"),
        "timestamp": F.lit(make_message(0, None)["msg_ts"]),
        "partition": F.lit(2),
        "offset": F.lit(3).cast("bigint"),
    }
    records = kafka.to_records(messages).withColumns(kafka_source_columns)
    assert collect_sorted_rows(kafka.from_records(records)) == collect_sorted_rows(
        messages
    )
    records_without_headers = records.withColumn(
        "headers", F.when(F.lit(False), F.col("headers"))
    )
    assert kafka.from_records(records_without_headers).first().feed_offset == 30_002


def test_scratch_scope_removes_only_its_own_intermediate_tables(spark):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    unscoped_paths = get_input_paths(materialize(spark.range(3)))
    with scratch_scope(spark):
        scoped_paths = get_input_paths(materialize(spark.range(3)))
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        path.is_relative_to(checkpoint_dir) for path in unscoped_paths + scoped_paths
    )
    assert all(path.exists() for path in unscoped_paths)
    assert not any(path.exists() for path in scoped_paths)


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_kafka_records_are_ordered_by_feed_offset(spark):
    messages = make_dataframe(
        spark, FEED.schema, [make_message(n, str(n)) for n in (3, 1, 4, 0, 2)]
    )
    assert [record.value for record in kafka.to_records(messages).collect()] == list(
        "01234"
    )


def test_order_per_key_partitions_topic_by_key_and_preserves_order(spark, as_at_scale):
    messages = spark.range(199, -1, -1).selectExpr(
        "id AS feed_offset",
        "'books' AS topic",
        "string(nullif(id % 20, 0)) AS msg_key",
        "string(id) AS msg_value",
    )
    records_df = kafka.to_records(messages, order_per_key=True)
    records = records_df.withColumn("sender", F.spark_partition_id()).collect()
    assert len(records) == 200
    assert len({record.sender for record in records if record.key}) > 1
    assert len({record.sender for record in records if not record.key}) > 1
    for key in range(1, 20):
        key_records = [record for record in records if record.key == str(key)]
        assert len({record.sender for record in key_records}) == 1
        assert [int(record.value) for record in key_records] == list(
            range(key, 200, 20)
        )
