"""Streaming deduplication that keeps the first message for each document or book."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelfworks.model import BOOK_COLLECTION, BOOKS, Namespace, Table, get_field_types
from shelfworks.operators.frames import aggregate_by
from shelfworks.operators.joins import absent
from shelfworks.operators.messages import book_inserts
from shelfworks.sources.store import Store
from shelfworks.streaming.runner import StreamRunner

_MESSAGE_COLUMNS = {"feed_offset": "bigint", "msg_ts": "timestamp"}
_INSERT_FIELDS = get_field_types("sku", "ten_sach", "gia_moi")
_ANNOUNCED_FIELDS = get_field_types("ten_sach", "ten_tac_gia", "the_loai", "gia_moi")

UNIQUE_INSERTS = Table(
    "unique_inserts",
    {"doc_id": "string", **_MESSAGE_COLUMNS, **_INSERT_FIELDS},
    ("doc_id",),
)
NEW_BOOKS = Table(
    "new_books", {"sku": "string", **_MESSAGE_COLUMNS, **_ANNOUNCED_FIELDS}, ("sku",)
)


def deduplicate_inserts(
    feed: DataFrame,
    target: Store,
    run: StreamRunner,
    namespace: Namespace = BOOK_COLLECTION,
) -> StreamingQuery:
    """Append each document's first insert to ``UNIQUE_INSERTS``, dropping redelivered messages."""
    target.create(UNIQUE_INSERTS)
    inserts = book_inserts(feed, _INSERT_FIELDS, namespace).dropna(subset="doc_id")
    unique_inserts = deduplicate_stream(inserts, ["doc_id"], "feed_offset")
    return run.start_stateful(unique_inserts, partial(target.append, UNIQUE_INSERTS))


def announce_new_books(
    feed: DataFrame,
    warehouse: Store,
    target: Store,
    run: StreamRunner,
    namespace: Namespace = BOOK_COLLECTION,
) -> StreamingQuery:
    """Append to ``NEW_BOOKS`` each SKU that is not in the warehouse when first seen in the feed."""
    target.create(NEW_BOOKS)

    def append_new_books(unique_books: DataFrame, batch: str) -> None:
        target.append(
            NEW_BOOKS, absent(unique_books, warehouse.read(BOOKS, "sku")), batch
        )

    books = book_inserts(feed, ["sku", *_ANNOUNCED_FIELDS], namespace).drop("doc_id")
    unique_books = deduplicate_stream(
        books.dropna(subset="sku"), ["sku"], "feed_offset"
    )
    return run.start_stateful(unique_books, append_new_books)


def deduplicate_stream(
    stream: DataFrame, key_columns: Sequence[str], order_column: str
) -> DataFrame:
    """Keep the row with the lowest ``order_column`` from each key's first batch, in update mode.

    ``dropDuplicates`` would keep an arbitrary row from that batch and send all rows of a hot key to
    one task. An aggregation is partially computed before the shuffle, but emits a key in every batch
    that contains it. To emit each key once, the state tracks its first and last batch timestamps,
    which are equal only in the first batch.

    The job fails if a later batch has a lower ``order_column`` value for a key, because the row
    already emitted was incorrect.
    """
    key_state = aggregate_by(
        stream.withColumn("batch_time", F.current_timestamp()),
        key_columns,
        row=F.min_by(
            F.struct(*(name for name in stream.columns if name not in key_columns)),
            order_column,
        ),
        first_batch=F.min("batch_time"),
        last_batch=F.max("batch_time"),
        lowest=F.min(F.struct(order_column, "batch_time")),
    )
    error_message = F.format_string(
        f"{order_column} %d arrived out of order", f"lowest.{order_column}"
    )
    order_check = F.when(
        F.expr("lowest.batch_time > first_batch"), F.raise_error(error_message)
    )
    return key_state.filter(
        order_check.otherwise(F.expr("first_batch = last_batch"))
    ).select(*key_columns, "row.*")
